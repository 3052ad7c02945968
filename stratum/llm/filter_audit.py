"""How a corpus's text filters act together: what each removes in every order, and what it alone is needed for.

One pass of a finite-state transducer over the UTF-8 bytes measures a text.  Its state says whether the last byte was in a
word.  A table gives, for each state and class of byte, whether a word begins and whether the byte counts as a capital, a
symbol or a code point.  The state depends on one byte only, so the table is looked up for all bytes of many texts at
once.  The word spans go into a hash table that compares bytes before it takes two words as equal.

The filters' verdicts make each document one of 32 combinations.  The counts of those, per source and label, answer every
order of the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.words import mix, text_slices
from stratum.session import stored

#: What each filter removes, in terms of the measures below and ``copied``.
FILTERS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * code_points",
    "D": "symbols > 0",
    "E": "copied",
}
MEASURES = ["words", "distinct_words", "capitals", "symbols", "code_points"]

# Classes of bytes, and what a byte of each class emits between words and within a word.
SPACE, PLAIN, CAPITAL, SYMBOL, CONTINUATION = range(5)
BEGINS, IS_CAPITAL, IS_SYMBOL, IS_POINT = 1, 2, 4, 8
EMITS = np.array([
    # SPACE    PLAIN              CAPITAL                         SYMBOL                         CONTINUATION
    [IS_POINT, BEGINS | IS_POINT, BEGINS | IS_CAPITAL | IS_POINT, BEGINS | IS_SYMBOL | IS_POINT, BEGINS],
    [IS_POINT, IS_POINT, IS_CAPITAL | IS_POINT, IS_SYMBOL | IS_POINT, 0],
], np.uint8)
CLASSES = np.full(256, PLAIN, np.uint8)
CLASSES[list(b" \t\n\v\f\r")] = SPACE
CLASSES[65:91] = CAPITAL
CLASSES[list(b"#$%&*|")] = SYMBOL
CLASSES[0x80:0xC0] = CONTINUATION
#: Word hashes are polynomials of the bytes; a word's bytes beyond so many repeat the powers.
_POWERS = np.multiply.accumulate(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def _same_bytes(data: np.ndarray, one: np.ndarray, other: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the spans of ``data`` that begin at ``one`` and ``other`` are equal; every length is above 0."""
    first = np.cumsum(lengths) - lengths
    step = np.arange(lengths.sum()) - np.repeat(first, lengths)
    equal = data[np.repeat(one, lengths) + step] == data[np.repeat(other, lengths) + step]
    return np.logical_and.reduceat(equal, first)


def distinct_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Indexes of one span for each distinct word of each owner, by open addressing of all spans at once."""
    if not len(starts):
        return starts
    first = np.cumsum(lengths) - lengths
    step = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = (data[np.repeat(starts, lengths) + step].astype(np.uint64) + np.uint64(1)) * _POWERS[step % len(_POWERS)]
    hashes = mix(np.add.reduceat(letters, first) + mix(owners.astype(np.uint64) + np.uint64(1)))
    size = 1 << int(2 * len(starts)).bit_length()
    slots = (hashes & np.uint64(size - 1)).astype(np.int64)
    table = np.full(size, -1)
    waiting = np.arange(len(starts))
    while len(waiting):
        slot = slots[waiting]
        free = table[slot] < 0
        table[slot[free]] = waiting[free]  # of several words for one slot, the last gets it
        held = table[slot]
        settled = held == waiting
        alike = np.flatnonzero(~settled & (hashes[held] == hashes[waiting]) & (owners[held] == owners[waiting])
                               & (lengths[held] == lengths[waiting]))
        if len(alike):
            settled[alike] = _same_bytes(data, starts[held[alike]], starts[waiting[alike]], lengths[waiting[alike]])
        waiting = waiting[~settled]
        slots[waiting] = (slots[waiting] + 1) & (size - 1)
    return table[table >= 0]


def measure(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Slices of (first row, one row of MEASURES for each text)."""
    for row, data, begins in text_slices(texts):
        count = len(begins) - 1
        found = np.zeros((count, len(MEASURES)), np.int64)
        if len(data):
            classes = CLASSES[data]
            inside = classes != SPACE
            state = np.append(False, inside[:-1])
            full = np.flatnonzero(np.diff(begins))
            state[begins[full]] = False
            emitted = EMITS[state.view(np.uint8), classes]
            for column, flag in ((0, BEGINS), (2, IS_CAPITAL), (3, IS_SYMBOL), (4, IS_POINT)):
                found[full, column] = np.add.reduceat((emitted & flag) != 0, begins[full], dtype=np.int64)
            starts = np.flatnonzero(emitted & BEGINS)
            # A word ends before a byte outside words and before the next text.
            last = inside.copy()
            last[:-1] &= ~state[1:] | ~inside[1:]
            owners = np.repeat(np.arange(count), found[:, 0])
            distinct = distinct_spans(data, starts, np.flatnonzero(last) + 1 - starts, owners)
            found[:, 1] = np.bincount(owners[distinct], minlength=count)
        yield row, found


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, but with its MEASURES and its ``text_key``; a NULL text is empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.drop_columns(["text"])
            for row, found in measure(batch.column("text")):
                part = kept.slice(row, len(found))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found.T.copy())], [*part.schema.names, *MEASURES])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(
        *[c for c in docs.columns if c != text_column], F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_key"), text.alias("text")
    )
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("text").schema)
    return rows.mapInArrow(scan, f"{fields}, {', '.join(f'{name} long' for name in MEASURES)}")


def filter_combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good, toxic): how many documents of each source fail exactly the filters in ``failed``.

    ``failed`` has one bit for each filter, the first filter's the lowest.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic")
    )
    *by_text, by_copy = FILTERS.values()
    failed = " + ".join(f"int({fails}) * {1 << k}" for k, fails in enumerate(by_text))
    verdicts = measured(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")).select(
        "doc_id", "part", "text_key", F.expr(failed).alias("failed")
    )
    rows = stored(verdicts, "filter-verdicts").join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # What is no text's first document is a copy.  So copies are counted as all less the first ones, and no group of
    # copies has to come together in one task.
    columns = ["part", "failed", "good", "toxic"]
    first = rows.groupBy("text_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *columns)).alias("first")).select("first.*")
    copied = 1 << len(by_text)
    counted = rows.select(*columns, F.lit(copied).alias("copied"), F.lit(1).alias("n")).unionByName(
        first.select(*columns, F.lit(0).alias("copied"), F.lit(1).alias("n"))
    ).unionByName(first.select(*columns, F.lit(copied).alias("copied"), F.lit(-1).alias("n")))
    return counted.groupBy("part", (F.col("failed") + F.col("copied")).alias("failed")).agg(
        F.sum("n").alias("documents"), F.sum(F.expr("n * good")).alias("good"), F.sum(F.expr("n * toxic")).alias("toxic")
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does to each source at each place of each order of the five filters.

    (part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley): the filter is the
    letter of ``filter_order`` at ``step``; for what each letter removes see FILTERS.  ``shapley`` is what the filter removes,
    added up over all orders.

    A NULL text is empty, a NULL source the part ''.  Of equal texts, the document with the smallest id is the original and
    the others are copies, whatever their source; rows without an id come last, and of repeated rows one counts as first.
    Documents without a label are neither good nor toxic; of several labels of a document, the highest counts.  Empty
    ``docs`` give no rows.
    """
    names = list(FILTERS)
    steps = ", ".join(
        f"struct('{''.join(order)}' AS filter_order, {k + 1} AS step, {1 << names.index(name)} AS own, "
        f"{sum(1 << names.index(before) for before in order[:k])} AS earlier)"
        for order in permutations(names) for k, name in enumerate(order)
    )
    # A document that fails n filters is removed by each of them in one of n orders.
    orders = factorial(len(names))
    total = lambda value, condition: F.coalesce(F.expr(f"sum({value}) FILTER (WHERE {condition})"), F.lit(0)).cast("long")
    removed = "(failed & own) <> 0 AND (failed & earlier) = 0"
    parts = filter_combinations(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("counts"))
    return parts.select("part", "counts", F.expr(f"inline(array({steps}))")).select(
        "part", "filter_order", "step", "own", "earlier", F.expr("inline(counts)")
    ).groupBy("part", "filter_order", "step").agg(
        total("documents", "(failed & (own | earlier)) = 0").alias("kept"),
        total("documents", removed).alias("removed"),
        total("documents", "(failed & own) <> 0 AND (failed & earlier) <> 0").alias("redundant"),
        total("documents", "failed = own").alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        total(f"documents * {orders} div bit_count(failed)", "(failed & own) <> 0").alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of the five filters over all documents."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
