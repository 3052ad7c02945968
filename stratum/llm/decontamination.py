"""Documents that hold benchmark items, found by greedy string tiling.

Documents and items are joined on hashes of ``tile`` successive words.  Only where they share such a seed are they
tiled: the longest run of words that both have and no tile covers yet becomes a tile, again and again, until
no run of ``tile`` words is left (running Karp-Rabin matching: the seed hashes are the rolling ones).
Tiles may stand in any order, so reordered passages are found.  An item leaks into a document if tiles cover at least
``coverage`` of the item's words.

Benchmark items are few and curated.  They go to the tasks in blocks of bounded size, each block in a pass of its
own over the documents; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.words import LETTERS_ONLY, mix, shingle_hashes, word_hashes

BLOCK_BYTES = 16 << 20
#: Pairs of equal seeds that are listed at a time.  A document with more of them repeats itself, and is tiled by run lengths.
LISTED_PAIRS = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)


def tiled_words(at_item: np.ndarray, at_doc: np.ndarray, tile: int, item_words: int) -> int:
    """Words of the item under tiles, given all (position in the item, position in the document) pairs of equal seeds."""
    covered_item = np.zeros(item_words, bool)
    covered_doc = np.zeros(int(at_doc.max()) + tile, bool)
    order = np.lexsort((at_item, at_doc - at_item))
    at_item, at_doc = at_item[order], at_doc[order]
    while len(at_item):
        breaks = np.flatnonzero((np.diff(at_item) != 1) | (np.diff(at_doc) != 1)) + 1
        starts, ends = np.append(0, breaks), np.append(breaks, len(at_item))
        longest = int((ends - starts).max())
        for k in starts[ends - starts == longest]:
            item = slice(at_item[k], at_item[k] + longest + tile - 1)
            doc = slice(at_doc[k], at_doc[k] + longest + tile - 1)
            if not covered_item[item].any() and not covered_doc[doc].any():
                covered_item[item] = covered_doc[doc] = True
        # A seed stays only while all its words are free on both sides.
        taken_item, taken_doc = np.append(0, np.cumsum(covered_item)), np.append(0, np.cumsum(covered_doc))
        free = (taken_item[at_item + tile] == taken_item[at_item]) & (taken_doc[at_doc + tile] == taken_doc[at_doc])
        at_item, at_doc = at_item[free], at_doc[free]
    return int(covered_item.sum())


class _Runs:
    """Hashes of all runs of any length in a text, from those whose length is a power of two."""

    def __init__(self, words: np.ndarray) -> None:
        self.levels = [words]
        while len(self.levels[-1]) > (step := 1 << len(self.levels) - 1):
            last = self.levels[-1]
            self.levels.append(mix(last[:-step] * _ODD + last[step:]))

    def of_length(self, length: int, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash and place of each run without covered words."""
        level = length.bit_length() - 1
        if len(covered) < length:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        # Two runs of a power of two, which may overlap, make up the length.
        half, count = self.levels[level], len(covered) - length + 1
        hashes = mix(half[:count] * _ODD + half[length - (1 << level) :][:count])
        taken = np.append(0, np.cumsum(covered))
        free = np.flatnonzero(taken[length:] == taken[:-length])
        return hashes[free], free


def tiled_words_by_length(item: np.ndarray, doc: np.ndarray, tile: int) -> int:
    """As `tiled_words`, from the word hashes themselves: finds the longest common run by halving, without listing pairs."""
    runs, covered = (_Runs(item), _Runs(doc)), (np.zeros(len(item), bool), np.zeros(len(doc), bool))
    found = lambda length: [run.of_length(length, marks) for run, marks in zip(runs, covered)]
    longest = min(len(item), len(doc))
    while True:
        low, high = tile - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            (ours, _), (theirs, _) = found(middle)
            low, high = (middle, high) if np.isin(ours, theirs).any() else (low, middle - 1)
        if low < tile:
            return int(covered[0].sum())
        longest = low
        (ours, at_item), (theirs, at_doc) = found(longest)
        order = np.argsort(theirs, kind="stable")
        theirs, at_doc = theirs[order], at_doc[order]
        begin, end = np.searchsorted(theirs, ours, "left"), np.searchsorted(theirs, ours, "right")
        begin = dict(zip(ours[end > begin].tolist(), begin[end > begin].tolist()))
        for run, at, stop in zip(ours.tolist(), at_item.tolist(), end.tolist()):
            if run not in begin or covered[0][at : at + longest].any():
                continue
            while begin[run] < stop:
                place = at_doc[begin[run]]
                begin[run] += 1
                if not covered[1][place : place + longest].any():
                    covered[0][at : at + longest] = covered[1][place : place + longest] = True
                    break


class _Items:
    """The seeds of one block of items, sorted by hash."""

    def __init__(self, texts: list[str], tile: int) -> None:
        self.tile = tile
        words, rows = [], []
        for row, hashes, bounds in word_hashes(pa.array(texts, pa.string()), LETTERS_ONLY):
            words.append(hashes)
            rows.append(np.repeat(np.arange(len(bounds) - 1) + row, np.diff(bounds)))
        self.hashes = np.concatenate(words)
        self.words = np.bincount(np.concatenate(rows), minlength=len(texts))
        self.bounds = bounds = np.append(0, np.cumsum(self.words))
        seeds, owner = shingle_hashes(self.hashes, bounds, tile)
        # An item shorter than a tile is one seed of all its words; documents are matched on as many.
        place = np.arange(len(seeds)) - np.searchsorted(owner, owner)
        size = np.minimum(self.words[owner], tile)
        self.sizes = {}
        for n in np.unique(size):
            of_size = np.flatnonzero(size == n)
            order = of_size[np.argsort(seeds[of_size], kind="stable")]
            self.sizes[int(n)] = (seeds[order], owner[order], place[order])

    def leaks(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(document row, item, covered words) of every pair that shares a seed."""
        for tile, (seeds, owner, place) in self.sizes.items():
            here, rows = shingle_hashes(words, bounds, tile)
            first, last = np.searchsorted(seeds, here, "left"), np.searchsorted(seeds, here, "right")
            hit = np.flatnonzero(last > first)
            hit = hit[np.diff(bounds)[rows[hit]] >= tile]
            if not len(hit):
                continue
            times = (last - first)[hit]
            # Whole documents, as many as have few enough pairs together.
            edges = np.append(np.flatnonzero(np.diff(rows[hit], prepend=-1)), len(hit))
            upto = np.append(0, np.cumsum(times))[edges]
            k = 0
            while k < len(edges) - 1:
                n = max(k + 1, int(np.searchsorted(upto, upto[k] + LISTED_PAIRS, "right")) - 1)
                part = hit[edges[k] : edges[n]]
                if upto[n] - upto[k] > LISTED_PAIRS:
                    row = rows[part[0]]
                    ranges = np.unique(np.stack([first[part], last[part]]), axis=1).T
                    for item in np.unique(np.concatenate([owner[a:b] for a, b in ranges])):
                        ours = self.hashes[self.bounds[item] : self.bounds[item + 1]]
                        yield row, item, tiled_words_by_length(ours, words[bounds[row] : bounds[row + 1]], tile)
                else:
                    yield from self._listed(part, part - np.searchsorted(rows, rows[part]), rows, first, times[edges[k] : edges[n]], owner, place, tile)
                k = n

    def _listed(self, hit, spot, rows, first, times, owner, place, tile) -> Iterator[tuple[int, int, int]]:
        """Tiles the documents of the seeds ``hit`` by listing every pair of equal seeds."""
        seed = np.repeat(first[hit], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        row, spot, item = np.repeat(rows[hit], times), np.repeat(spot, times), owner[seed]
        order = np.lexsort((item, row))
        row, spot, item, at = row[order], spot[order], item[order], place[seed][order]
        edges = np.flatnonzero((np.diff(row) != 0) | (np.diff(item) != 0)) + 1
        for a, b in zip(np.append(0, edges), np.append(edges, len(row))):
            yield row[a], item[a], tiled_words(at[a:b], spot[a:b], tile, int(self.words[item[a]]))


def _plain(text: str) -> Column:
    """Lower-case text with a space for every sign beyond ASCII that is neither letter nor digit, such as curly quotes."""
    return F.lower(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "))


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, tile: int = 5, coverage: float = 0.5,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
) -> DataFrame:
    """(id, item_id, coverage): a row for each document and benchmark item of which it holds at least ``coverage``.

    Words are runs of letters and digits; case does not count.  NULL texts are empty, and neither
    an empty text nor an empty item matches anything.  Repeated documents or items give repeated rows.  An empty
    benchmark gives no rows.  Columns other than the id and the text are not read.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    item_type = benchmark.schema[item_column].dataType.simpleString()
    schema = f"{id_column} {id_type}, {item_column} {item_type}, coverage double"
    source = docs.select(F.col(id_column), _plain(text_column).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    id_kind = benchmark.select(item_column).limit(0).toArrow().schema.field(0).type
    for ids, texts in _blocks(benchmark.select(item_column, _plain("text").alias("text"))):
        items, item_ids = _Items(texts, tile), pa.array(ids, id_kind)

        def search(batches: Iterator[pa.RecordBatch], items=items, item_ids=item_ids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [
                    (row + first, item, words / items.words[item])
                    for first, hashes, bounds in word_hashes(batch.column("text"), LETTERS_ONLY)
                    for row, item, words in items.leaks(hashes, bounds)
                    if words >= coverage * items.words[item]
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([h[0] for h in hits], pa.int64())),
                        item_ids.take(pa.array([h[1] for h in hits], pa.int64())),
                        pa.array([h[2] for h in hits], pa.float64()),
                    ],
                    [id_column, item_column, "coverage"],
                )

        found = found.unionByName(source.mapInArrow(search, schema))
    return found


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """The items that have a word, in blocks of about BLOCK_BYTES."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}]")).toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text.encode())
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def without_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.

    Each row is judged by its own text, so rows without an id are too, and a clean row stays whatever other rows have its id.
    """
    key = F.unhex(F.md5(F.coalesce(F.col(text_column), F.lit("")).cast("binary")))
    texts = docs.select(key.alias("leaked_text"), F.col(text_column).alias("text"))
    leaked = benchmark_leaks(texts, benchmark, id_column="leaked_text").select("leaked_text").distinct()
    return docs.join(leaked, key == leaked["leaked_text"], "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that is there."""
    return benchmark_leaks(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
