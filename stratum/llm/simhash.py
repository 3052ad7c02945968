"""Near-duplicate documents by SimHash fingerprints, searched with pigeonring filtering.

A fingerprint has 64 bits in a ring of four segments of 16.  If two fingerprints differ in at most three bits, then from
at least one segment on, every chain of successive segments stays within its proportional budget: one segment may differ
in 3/4 bit, so not at all, two in 1, three in 2, and all four in 3.  (Otherwise the chains that break their budget would
cover the ring, and the differences would add up to more than three.)

So the first two segments of a chain make a join key of 32 bits: one side offers it as it is, the other also with each
bit of the second segment set.  Only pairs that meet on such a key and keep the budget of three segments get to the full
comparison.  No pair within three bits is missed, and copies count once, since only distinct fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.skew import join_frequent
from stratum.operators.components import connected_components
from stratum.session import shared_dir

SEED = 42
SEGMENTS = 4
#: Hashes whose bits are counted at a time.
CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The bits that over half of the text's shingles have set in their XXH64; 0 for a text without words.

    Words are separated by ASCII white space, ASCII letters are folded to lower case, and a shingle that occurs again
    counts again.  A text with fewer words has one shingle of all.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    count = max(1, len(found) - words + 1)
    ones = np.zeros(64, np.int64)
    for k in range(0, count, CHUNK):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(found[i : i + words]), SEED) for i in range(k, min(k + CHUNK, count))), np.uint64
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint's 64 bits are a long.  A NULL text is empty."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string"))
    return rows.mapInArrow(sketch, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def similar_fingerprints(distinct: DataFrame) -> DataFrame:
    """(one, other): each two of the distinct longs in column ``fingerprint`` that differ in one to three bits.

    A pair may come more than once.
    """
    turned = [
        f"struct({k}L AS start, shiftrightunsigned(fingerprint, {16 * k}) | shiftleft(fingerprint, {64 - 16 * k}) AS ring)"
        for k in range(SEGMENTS)
    ]
    chains = distinct.select(F.expr(f"inline(array({', '.join(turned)}))")).withColumn(
        "key", F.expr("shiftleft(start, 32) | (ring & 4294967295L)")
    )
    # A bit that is set already gives the key itself again.
    reached = chains.select(F.col("ring").alias("other"), F.expr(
        "explode(array_distinct(concat(array(key), transform(sequence(16, 31), bit -> key | shiftleft(1L, bit)))))"
    ).alias("key"))
    differ = "(ring ^ other)"
    pairs = chains.join(reached, "key").where(
        f"({differ} & 4294967295L) <> 0 OR ring < other"  # equal keys meet both ways
    ).where(f"bit_count({differ} & 281474976710655L) <= 2").where(f"bit_count({differ}) <= 3")
    back = "shiftleft({0}, cast(16 * start AS int)) | shiftrightunsigned({0}, cast(64 - 16 * start AS int))"
    return pairs.select(F.expr(back.format("ring")).alias("one"), F.expr(back.format("other")).alias("other"))


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` is 16 hex digits.  ``component_id`` is the smallest id that can be reached from the row over links,
    its own included; a link joins fingerprints that differ in at most three bits.  NULL, empty and blank texts have the
    fingerprint zero, which links like any other.  Repeated rows come back repeated.  A row without an id has the component
    of its fingerprint, NULL if no row of that component has an id.  Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, id_column, text_column, words).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("rows")).checkpoint()
    linked = connected_components(similar_fingerprints(distinct), "one", "other").withColumnRenamed("vertex", "fingerprint")
    members = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("size")).checkpoint()
    classes = join_frequent(members, smallest, "component", "size").select("fingerprint", "component_id", "rows").checkpoint()
    return join_frequent(rows, classes, "fingerprint", "rows").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the component of similar documents of every document."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
