"""Packing of tokenized documents into training sequences with a fixed mixture of sources.

Every source is a queue of tokens, its documents end to end.  Deficit round-robin serves the queues: each sequence takes
from every queue its share of the length, and the fraction of a token that a queue is owed is carried to the next
sequence.  When a queue runs out the others take over its share.  All of this follows from the queues' lengths alone, so
the schedule is a handful of stretches with constant shares (at most two for each source), and every task works out by
itself which sequences its documents fall into.  Deficits therefore carry across sequences and partitions alike.

Documents are tokenized once, and the tokens are kept in a table in the shared folder while their counts are added up.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.session import new_run_dir

#: How byte-level BPE cuts text into the words that it merges separately.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
#: White space that can only stand alone if none of these occurs.
RUNS = ("  ", " \n", "\n ", "\n\n", *"\t\r\v\f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B)))
#: Text that stands for one token of its own.
SPECIAL = {"<|endoftext|>": 50256}
#: Shares are whole parts of this many, which keeps the arithmetic exact in 64 bits for up to 10^14 tokens.
PARTS = 1 << 16


class _Encoder:
    """Token ids of a text as little-endian 32-bit integers."""

    def __init__(self, ranks: str) -> None:
        with open(ranks, "rb") as lines:
            vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # The last space before a word belongs to the word.  Only runs of white space need the look-ahead, which is slow.
        self.any_space, self.single_spaces = (
            tiktoken.Encoding(ranks, pat_str=WORDS + spaces, mergeable_ranks=vocabulary, special_tokens=SPECIAL)
            for spaces in (r"|\s+(?!\S)|\s+", r"|\s+")
        )

    def __call__(self, text: str | None) -> bytes:
        text = text or ""
        encoding = self.any_space if any(run in text for run in RUNS) else self.single_spaces
        special = any(token in text for token in SPECIAL)
        return np.array(encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text), "<u4").tobytes()


_encoders: dict[str, _Encoder] = {}


def _tokenize(batches: Iterator[pa.RecordBatch], path: str, end_token: int) -> Iterator[pa.RecordBatch]:
    """Tokens of each document, and where they begin among those that this partition has of the source."""
    if path not in _encoders:
        _encoders[path] = _Encoder(path)
    encode = _encoders[path]
    partition, queued = TaskContext.get().partitionId(), {}
    end = np.array([end_token], "<u4").tobytes()
    for batch in batches:
        for k in range(0, len(batch), 500):
            part = batch.slice(k, 500)
            tokens = [encode(text) + end for text in part.column("text").to_pylist()]
            starts = []
            for source, ids in zip(part.column("source").to_pylist(), tokens):
                starts.append(queued.get(source, 0))
                queued[source] = starts[-1] + len(ids) // 4
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("source"), pa.array([partition] * len(part), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(ids) // 4 for ids in tokens], pa.int64()),
                 pa.array(tokens, pa.binary())],
                ["id", "source", "part", "start", "length", "tokens"],
            )


@dataclass(frozen=True)
class _Stretch:
    """Sequences in a row that take the same shares; arrays have an entry for each queue."""

    first: int
    count: int
    length: int
    upto: np.ndarray  # parts of the length that go to this queue and those before it, after a leading 0
    taken: np.ndarray  # tokens that each queue has given before

    def edges(self, queue: int, sequence: np.ndarray | int) -> np.ndarray:
        """Tokens that the first ``queue`` queues have given when ``sequence`` sequences are full."""
        return sequence * self.length * self.upto[queue] // self.upto[-1]

    def given(self, queue: int, sequence: np.ndarray | int) -> np.ndarray:
        return self.edges(queue + 1, sequence) - self.edges(queue, sequence)


def schedule(queues: list[int], shares: list[float], length: int) -> list[_Stretch]:
    """The stretches that empty queues of so many tokens, taking ``shares`` of every sequence while they last."""
    left = np.array(queues, np.int64)
    parts = np.maximum(1, np.round(np.array(shares, float) / max(sum(shares), 1e-300) * PARTS)).astype(np.int64)
    out, first = [], 0
    while left.any():
        upto = np.append(0, np.cumsum(np.where(left > 0, parts, 0)))
        stretch = _Stretch(first, 0, length, upto, np.array(queues) - left)
        active = np.flatnonzero(left)
        count = min(int(left[k]) * int(upto[-1]) // (length * int(parts[k])) for k in active)
        while count and any(stretch.given(k, count) > left[k] for k in active):
            count -= 1
        if count:
            given = np.array([stretch.given(k, count) for k in range(len(left))])
        else:  # a queue ends within this sequence: the others fill it up
            count, room, given = 1, length, np.zeros_like(left)
            for k in sorted(active, key=lambda k: left[k] / parts[k]):
                given[k] = min(left[k], room, -(-length * parts[k] // upto[-1]))
                room -= given[k]
            for k in active:
                more = min(left[k] - given[k], room)
                given[k] += more
                room -= more
            upto, length_here = np.append(0, np.cumsum(given)), length - int(room)
            stretch = _Stretch(first, 1, length_here, upto, stretch.taken)
        out.append(_Stretch(first, count, stretch.length, stretch.upto, stretch.taken))
        left = left - given
        first += count
    return out


def place(stretches: list[_Stretch], queue: int, start: int, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(position in the queue, length, sequence, offset) of the pieces of ``length`` tokens from ``start`` on."""
    for s in stretches:
        share = int(s.upto[queue + 1] - s.upto[queue])
        low, high = start - int(s.taken[queue]), start + length - int(s.taken[queue])
        high = min(high, int(s.given(queue, s.count)))
        low = max(low, 0)
        if low >= high:
            continue
        per = s.length * share
        near = low * int(s.upto[-1]) // per, high * int(s.upto[-1]) // per
        sequence = np.arange(max(0, near[0] - 2), min(s.count, near[1] + 2))
        begin = s.given(queue, sequence)
        a, b = np.maximum(begin, low), np.minimum(s.given(queue, sequence + 1), high)
        offset = s.edges(queue, sequence + 1) - s.edges(queue, sequence) + a - begin
        held = b > a
        yield (a + int(s.taken[queue]))[held], (b - a)[held], (sequence + s.first)[held], offset[held]


def pack(
    docs: DataFrame, tokenizer: str, length: int = 2048, mixture: Mapping[str, float] | None = None,
    end_token: int = 1, with_tokens: bool = True,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """One row for each piece of a document: id, start, length, ids_crc32, doc_tokens, sequence_id, offset, source, tokens.

    ``tokenizer`` is the path, on every executor, of the ranks of a byte-level BPE vocabulary.  A document is its text's tokens and
    ``end_token``; NULL texts are empty, so every row has a token.  Every sequence is full except the last one, and each
    token is in exactly one piece.  ``mixture`` has the share of each source (sources it lacks come last, when
    all others are used up); by default sources keep the shares they have in ``docs``.  Documents without a source
    are a source of their own, named "".  Repeated rows are packed as often as they occur.  ``tokens`` holds
    the piece's ids as little-endian 32-bit integers, or NULL without ``with_tokens``.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    source = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    folder = new_run_dir(spark, "tokens")
    schema = f"id {id_type}, source string, part int, start bigint, length bigint, tokens binary"
    source.mapInArrow(lambda batches: _tokenize(batches, tokenizer, end_token), schema).write.option(
        "compression", "zstd"
    ).parquet(folder)
    tokens = spark.read.schema(schema).parquet(folder)

    # One row for each source and partition, so neither the window nor the join below has a large group.
    parts = tokens.groupBy("source", "part").agg(F.sum("length").alias("count"))
    before = F.sum("count").over(Window.partitionBy("source").orderBy("part")) - F.col("count")
    parts = parts.select("source", "part", "count", before.alias("before")).checkpoint()
    totals = {r["source"]: r["count"] for r in parts.groupBy("source").agg(F.sum("count").alias("count")).collect()}
    names = sorted(totals)
    shares = [totals[n] if mixture is None else mixture.get(n, 0.0) for n in names]
    stretches = schedule([totals[n] for n in names], shares, length)
    queue = {name: k for k, name in enumerate(names)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                rows, pieces, sums, held = [], [], [], []
                columns = (part.column(c).to_pylist() for c in ("source", "at", "length", "tokens"))
                for row, (name, at, count, ids) in enumerate(zip(*columns)):
                    for a, n, sequence, offset in place(stretches, queue[name], at, count):
                        rows.append(np.full(len(a), row))
                        pieces.append((a - at, n, sequence, offset))
                        cuts = [ids[4 * i : 4 * j] for i, j in zip((a - at).tolist(), (a - at + n).tolist())]
                        held += cuts if with_tokens else [None] * len(cuts)
                        sums += map(zlib.crc32, cuts)
                if not rows:
                    continue
                rows = pa.array(np.concatenate(rows))
                start, n, sequence, offset = (pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*pieces))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(rows), start, n, pa.array(sums, pa.int64()),
                     part.column("length").take(rows), sequence, offset, part.column("source").take(rows),
                     pa.array(held, pa.binary())],
                    [id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", "tokens"],
                )

    return tokens.join(parts, ["source", "part"]).select(
        "id", "source", (F.col("before") + F.col("start")).alias("at"), "length", "tokens"
    ).mapInArrow(
        cut,
        f"{id_column} {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint, source string, tokens binary",
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens that all have the corpus's mixture."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """``pack`` with the byte-level tokenizer in the folder that TOKENIZER_DIR names, without the tokens themselves."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(docs, tokenizer, with_tokens=False).drop("tokens")
