"""The corpus pipeline on small tables: copies leave one document, clean ones stay, and empty tables pass through."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import sentence

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def tables(spark, scratch):
    """Writes the tables of a folder; the texts are made up."""

    def write(texts, labels=(), benchmark=()):
        rows = [(i, t, "en", None if i % 3 else "s", len(t or "")) for i, t in enumerate(texts)]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame(list(benchmark), "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch

    return write


def test_copies_leave_one_document_and_no_stub(spark, tables):
    original = f"Read more\n{sentence(1, 70)}\nBy the staff\n{sentence(2, 70)}"
    clean = [sentence(10 + k, 80) for k in range(5)]
    folder = tables([original, *clean, original, original, None, "", f"{sentence(3, 60)} {sentence(4, 30)}"], benchmark=[(1, sentence(3, 60))])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert kept.pop(0) == original and [kept.pop(k) for k in range(1, 6)] == clean
    assert set(kept.values()) <= {None, ""} and len(kept) <= 1
    packed = corpus_pipeline.run(spark, folder).select("doc_id").distinct().count()
    assert packed == 6 + len(kept)


def test_empty_tables_pass_through(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
