"""A training corpus from raw documents: poor text, boilerplate, near copies and benchmark leaks go, the rest is packed.

Each stage takes (spark, docs, folder), where the folder has the tables ``labels`` and ``benchmark``, and returns a DataFrame.
Rows without a text are empty documents.  Repeated rows and copies leave one row, and documents without an id are judged by their
text.  Any table may be empty, and columns beyond those of ``documents`` are carried along to the last stage.

``run`` writes each stage's result as Parquet and reads it again for the next, so a stage's plan begins at stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import decontamination, line_templates, near_duplicates, packing, quality
from stratum.session import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression classifier accepts."""
    return quality.of_good_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines whose template recurs in other documents; ``n_chars`` follows the text.

    A copy of another document would be left as a stub of its short lines.  So documents go of which less than a fifth remains.
    """
    return line_templates.without_recurring_lines(docs, least_left=0.2).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_recurring_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus of the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stored = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
