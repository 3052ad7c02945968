"""Choosing documents like those of a target collection, by importance resampling over hashed word features.

The features of a text are its words and its pairs of successive words, hashed into buckets by CRC-32.  A bucket's gain is
the log ratio of its share in the target texts to its share in all documents.  A document weighs the mean gain of its
features, and Gumbel noise that its id decides turns the largest weights into a random draw without replacement.

The CRCs of a slice of texts are computed together: its distinct features are grouped by length into byte matrices, whose
columns update the CRCs of all rows at once, and the buckets go back to every place where the feature occurs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.words import LETTERS_ONLY, text_slices
from stratum.session import stored

BUCKETS = 10_000
#: Longer features are rare, so a matrix would have many columns for few rows; zlib takes them one by one.
MATRIX_COLUMNS = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    """What each value of the lowest byte adds to a CRC-32 as that byte is shifted out."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1).astype(np.uint32)
    return table


_TABLE = _crc_table()


def span_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``data``."""
    crcs = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[order], return_index=True)
    for size, group in zip(sizes, np.split(order, first[1:])):
        if size > MATRIX_COLUMNS:
            crcs[group] = [zlib.crc32(data[k : k + size]) for k in starts[group]]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(data, size)[starts[group]]
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        crcs[group] = ~crc
    return crcs


def feature_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of (first row, bucket of every feature, where each row's features begin, with an end entry)."""
    for row, raw, begins in text_slices(texts):
        edge = np.zeros(len(raw) + 1, bool)
        edge[begins] = True
        inside = np.append(~LETTERS_ONLY[raw], False)
        before = np.append(False, inside[:-1])
        starts = np.flatnonzero(inside & (edge | ~before))
        lengths = np.flatnonzero(before & (edge | ~inside)) - starts
        firsts = np.searchsorted(starts, begins)
        if not len(starts):
            yield row, np.zeros(0, np.int64), firsts
            continue
        # The words again, lower-case, with one space after each: a feature is then one span.
        places = np.cumsum(lengths + 1) - lengths - 1
        data = np.full(places[-1] + lengths[-1] + 1, 32, np.uint8)
        letters = _LOWER[raw[inside[:-1]]]
        data[np.arange(len(letters)) + np.repeat(np.arange(len(starts)), lengths)] = letters

        offsets = np.append(0, np.cumsum(lengths))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        _, word, word_of = np.unique(codes, return_index=True, return_inverse=True)
        follows = np.ones(len(starts), bool)
        follows[firsts[1:][firsts[1:] > 0] - 1] = False  # the last word of a text has no successor
        left = np.flatnonzero(follows)
        _, pair, pair_of = np.unique(codes[left] * len(codes) + codes[left + 1], return_index=True, return_inverse=True)
        pair = left[pair]
        crcs = span_crcs(
            data, np.append(places[word], places[pair]), np.append(lengths[word], lengths[pair] + 1 + lengths[pair + 1])
        )
        buckets = (crcs % BUCKETS).astype(np.int64)
        # Each word is followed by its pair, so that a row's features stay together.
        both = np.empty((len(starts), 2), np.int64)
        both[:, 0] = buckets[word_of]
        both[left, 1] = buckets[len(word) + pair_of]
        taken = np.ones((len(starts), 2), bool)
        taken[:, 1] = follows
        yield row, both[taken], np.append(0, np.cumsum(taken.sum(axis=1)))[firsts]


def bucket_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets, _ in feature_buckets(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "features"])

    counts = np.zeros(BUCKETS, np.int64)
    found = docs.select(F.col(text_column).cast("string")).mapInArrow(count, "bucket long, features long")
    for row in found.groupBy("bucket").agg(F.sum("features").alias("features")).collect():  # at most BUCKETS rows
        counts[row["bucket"]] = row["features"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much more often a bucket occurs in the target, smoothed by one feature a bucket."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
        for s, t in zip(documents.tolist(), target.tolist())
    ], np.int64)


def score_documents(
    docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 7
) -> DataFrame:
    """(id, n_features, weight, score) of every row: how much its features occur in ``target``'s texts, and that with noise.

    A text without words, a NULL one included, weighs 0.  The noise follows from ``seed`` and the id; without an id
    there is no score.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, text_column))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, buckets, begins in feature_buckets(batch.column(1)):
                total = np.append(0, np.cumsum(gains[buckets]))[begins]
                count = np.diff(begins)
                weights = np.diff(total) // np.maximum(count, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(count)), pa.array(count), pa.array(weights)], ["id", "n_features", "weight"]
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string"))
    weighed = rows.mapInArrow(weigh, f"id {rows.schema['id'].dataType.simpleString()}, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))
    return weighed.select(F.col("id").alias(id_column), "n_features", "weight", (F.col("weight") + noise).alias("score"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
    id_column: str = "doc_id", text_column: str = "text", seed: int = 7,
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every row of ``docs``; those drawn are ranked from 1 on, the others have NULL.

    Drawn are the highest scores, ``percent`` of the texts with at least ``min_words`` words, rounded down; the smaller id
    wins a tie.  Repeated rows tie and may each be drawn.  Rows without an id are not drawn and do not count.  An empty
    ``target`` prefers features that are rare in ``docs``.
    """
    scored = stored(score_documents(docs, target, id_column, text_column, seed), "scored")
    enough = (F.col("n_features") >= 2 * min_words - 1) & F.col("score").isNotNull()
    # Scores are whole numbers within a range that does not grow with the rows, and the noise spreads rows over them: no
    # score has more than 1 in 2,700.  So the table of scores stays small, and so does what has one score.
    better = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scores = scored.where(enough).groupBy("score").agg(F.count("*").alias("rows")).select(
        "score", F.coalesce(F.sum("rows").over(better), F.lit(0)).alias("before"),
        F.floor(F.sum("rows").over(everything) * percent / 100).alias("wanted"),
    )
    scores = F.broadcast(stored(scores.where("before < wanted"), "scores"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(id_column))
    columns = [id_column, "n_features", "weight", "score"]
    ranked = scored.where(enough).join(scores, "score").select(
        *columns, F.when(place <= F.col("wanted"), place).cast("long").alias("rank")
    )
    others = scored.where(~enough).unionByName(scored.where(enough).join(scores, "score", "left_anti"))
    return ranked.unionByName(others.select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark's texts, and the rank of the quarter that is drawn."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
