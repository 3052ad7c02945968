"""Near-duplicate documents by weighted MinHash (ProbMinHash), banding and verification.

Each document's five-word shingles, weighted by the logarithm of how often they occur, run Poisson processes whose
arrivals fall into the registers of a signature.  A register keeps the shingle that arrived first, so two
documents agree on a register with their probability Jaccard similarity.  A shingle stops as soon as its
next arrival is later than every register's first, which ends the work early.  The logarithm keeps a phrase that a text repeats
hundreds of times from filling the signature, so that texts with the same shingles agree whatever they repeat.

Registers are cut into bands.  Documents that agree on a band form a bucket, and each is compared with the bucket's most
connected member by the exact Jaccard similarity of the shingle sets.  Those that fail lead finer buckets in two more
passes, where two and three bands must agree, and are compared with all that they meet there.  A bucket of n copies
therefore costs n comparisons, never n squared, and equal texts are one document from the start.  At last, where a bucket still
holds several classes, all its pairs of different classes are compared, so that no bucket hides a link between classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.words import mix, shingle_hashes, word_hashes
from stratum.operators.components import connected_components
from stratum.session import brief_shuffles, shared_dir, stored

BANDS = 25
BAND_REGISTERS = 5
#: How many neighbouring bands must agree in each pass.
WIDTHS = (1, 2, 3)
#: Members of a bucket that are compared with as many others at a time.
BLOCK_MEMBERS = 500
#: Bits of the broadcast filter that keeps texts without a possible partner out of the shuffles: 8 MB, whatever the input's size.
FILTER_BITS = 1 << 26
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64((1 << 48) - 1)


def _weighted_sets(shingles: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, 48-bit shingle) keys in order, and how often each occurs; under 65,536 rows."""
    return np.unique((rows.astype(np.uint64) << np.uint64(48)) | (shingles >> np.uint64(16)), return_counts=True)


def prob_min_hash(keys: np.ndarray, counts: np.ndarray, n_rows: int, registers: int) -> np.ndarray:
    """The shingle of `_weighted_sets` that arrives first in each register of each row; 0 where a row has none."""
    weights = 1 + np.log2(counts)
    items, row = mix(keys & _LOW), (keys >> np.uint64(48)).astype(np.int64)
    first = np.full(n_rows * registers, np.inf)
    owner = np.zeros(n_rows * registers, np.uint64)
    now = np.zeros(len(items))
    running = np.arange(len(items))
    state = items.copy()
    while len(running):
        state[running] += _STEP
        random = mix(state[running])
        now[running] -= np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weights[running]
        slot = row[running] * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, now[running])
        won = first[slot] == now[running]
        owner[slot[won]] = items[running[won]]
        latest = first.reshape(n_rows, registers).max(axis=1)
        running = running[now[running] < latest[row[running]]]
    return owner.reshape(n_rows, registers)


def _band_keys(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    power = np.multiply.accumulate(np.full(BAND_REGISTERS, _STEP))
    for batch in batches:
        for row, hashes, bounds in word_hashes(batch.column("text")):
            n = len(bounds) - 1
            shingles, counts = _weighted_sets(*shingle_hashes(hashes, bounds, words))
            owner = prob_min_hash(shingles, counts, n, BANDS * BAND_REGISTERS)
            keys = (owner.reshape(n, BANDS, BAND_REGISTERS) * power).sum(axis=2, dtype=np.uint64)
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))[np.diff(bounds) > 0]
            sizes = np.where(np.diff(bounds) > 0, BANDS, 0)
            bands = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(keys.ravel().view(np.int64))
            )
            size = pa.array(np.bincount((shingles >> np.uint64(48)).astype(np.int64), minlength=n), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(row, n), batch.column("text_key").slice(row, n), size, bands],
                ["id", "text_key", "size", "bands"],
            )


def _shingle_sets(texts: pa.Array, words: int) -> np.ndarray:
    parts = [
        (shingles, rows + row)
        for row, hashes, bounds in word_hashes(texts)
        for shingles, rows in [shingle_hashes(hashes, bounds, words)]
    ]
    return _weighted_sets(*(np.concatenate(x) for x in zip(*parts)))[0]


def jaccard(left: pa.Array, right: pa.Array, words: int) -> np.ndarray:
    """Similarity of the shingle sets of each pair of texts; 0 for a pair where either has no word."""
    sets = [_shingle_sets(texts, words) for texts in (left, right)]
    count = [np.bincount((x >> np.uint64(48)).astype(np.int64), minlength=len(left)) for x in sets]
    both = np.intersect1d(*sets, assume_unique=True)
    shared = np.bincount((both >> np.uint64(48)).astype(np.int64), minlength=len(left))
    return shared / np.maximum(count[0] + count[1] - shared, 1)


def jaccard_grid(left: pa.Array, right: pa.Array, words: int) -> np.ndarray:
    """Similarity of the shingle sets of every text in ``left`` with every one in ``right``."""
    sets = [_shingle_sets(texts, words) for texts in (left, right)]
    rows = [(x >> np.uint64(48)).astype(np.int64) for x in sets]
    count = [np.bincount(row, minlength=len(texts)) for row, texts in zip(rows, (left, right))]
    common = np.intersect1d(*(x & _LOW for x in sets))
    shared = np.zeros((len(left), len(right)), np.float32)
    for k in range(0, len(common), 4096):
        part, held = common[k : k + 4096], []
        for x, row, texts in zip(sets, rows, (left, right)):
            place = np.minimum(np.searchsorted(part, x & _LOW), len(part) - 1)
            hit = part[place] == x & _LOW
            held.append(np.zeros((len(texts), len(part)), np.float32))
            held[-1][row[hit], place[hit]] = 1
        shared += held[0] @ held[1].T
    return shared.astype(np.float64) / np.maximum(count[0][:, None] + count[1] - shared, 1)


def _compare(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), 64):
            part = batch.slice(k, 64)
            similarity = jaccard(part.column("text"), part.column("leader_text"), words)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("leader"), pa.array(similarity)], ["id", "leader", "similarity"]
            )


def _apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Those of ``pairs`` (id, leader) that ``links`` do not join directly or through one leader."""
    heads = links.groupBy("id").agg(F.min("leader").alias("head"))
    other = heads.select(F.col("id").alias("leader"), F.col("head").alias("other"))
    return pairs.join(heads, "id", "left").join(other, "leader", "left").where(
        "coalesce(head, id) <> coalesce(other, leader)"
    ).select("id", "leader").join(links, ["id", "leader"], "left_anti")


def _cells(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """(bucket, block, chunk, id, class, one, other): what to compare where a bucket holds several classes of ``links``.

    A bucket's first leader has met all others, so it stays out, and of buckets with the same other members one is enough.
    Two members of different classes are never both in the bucket's largest class.  So the members outside it, in chunks, meet
    all members, in blocks, and each pair of a block and a chunk is a group of bounded size.
    """
    classes = connected_components(links, "id", "leader").select(F.col("vertex").alias("id"), "component")
    members = candidates.join(classes, "id", "left").select(
        "id", "first_rank", F.coalesce("component", "id").alias("class"), F.explode("bands").alias("bucket")
    ).where("bucket IS NOT NULL")
    marks = [F.xxhash64("id"), F.xxhash64("id", F.lit(1))]
    buckets = members.groupBy("bucket", "class").agg(
        F.count("*").alias("count"), F.min(F.struct("first_rank", "id")).alias("first"), *[F.bit_xor(m).alias(f"mark{k}") for k, m in enumerate(marks)]
    ).groupBy("bucket").agg(
        F.max(F.struct("count", "class")).alias("most"), F.sum("count").alias("size"), F.count("*").alias("classes"),
        F.min(F.struct("first", "count")).alias("lead"), F.bit_xor("mark0").alias("mark0"), F.bit_xor("mark1").alias("mark1"),
    ).where("classes - int(lead.count = 1) > 1").withColumn("id", F.col("lead.first.id"))
    # Taking the leader's hash out again leaves the mark of the other members.
    mixed = buckets.groupBy("size", *[F.col(f"mark{k}").bitwiseXOR(m).alias(f"others{k}") for k, m in enumerate(marks)]).agg(
        F.min(F.struct("bucket", "most", F.col("id").alias("leader"))).alias("of")
    ).select(
        "of.bucket", "of.leader", F.col("of.most.class").alias("largest"), F.ceil(F.col("size") / BLOCK_MEMBERS).alias("blocks"),
        F.ceil((F.col("size") - F.col("of.most.count")) / BLOCK_MEMBERS).alias("chunks"),
    )
    members = members.join(mixed, "bucket").where("id <> leader").checkpoint()

    def dealt(rows: DataFrame, one: str, every: str, other: bool) -> DataFrame:
        return rows.select(
            "bucket", "id", "class", F.lit(not other).alias("one"), F.lit(other).alias("other"), F.expr(f"pmod(xxhash64(id), {one}s)").alias(one),
            F.explode(F.expr(f"sequence(0, {every}s - 1)")).alias(every),
        )

    both = dealt(members, "block", "chunk", False).unionByName(dealt(members.where("class <> largest"), "chunk", "block", True))
    # A member that stands on both sides of a cell brings its text once.
    return both.groupBy("bucket", "block", "chunk", "id", "class").agg(F.bool_or("one").alias("one"), F.bool_or("other").alias("other"))


def _joining_links(cell: pa.Table, words: int, similarity: float) -> pa.Table:
    """A link (id, leader) for each two classes that near duplicates in the cell join."""
    classes = cell.column("class").combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    sides = [np.flatnonzero(cell.column(side).to_numpy()) for side in ("one", "other")]
    alike = jaccard_grid(*(cell.column("text").take(pa.array(side)).combine_chunks() for side in sides), words) >= similarity
    left, right = (side[k] for side, k in zip(sides, np.nonzero(alike)))
    low, high = np.minimum(classes[left], classes[right]), np.maximum(classes[left], classes[right])
    apart = np.flatnonzero(low != high)
    first = apart[np.unique(low[apart] * len(cell) + high[apart], return_index=True)[1]]
    ids = cell.column("id")
    return pa.table({"id": ids.take(pa.array(left[first])), "leader": ids.take(pa.array(right[first]))})


def _perhaps_among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most of those whose id is not in ``wanted``; all others stay, and nothing is shuffled."""
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    marked = texts.withColumns({"part": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)})
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 + 1 AS int), 1)")), 16, 10).cast("int")
    return marked.join(F.broadcast(bits), "part").where(F.getbit(byte, F.expr("cast(bit % 8 AS int)")) == 1).select(*texts.columns)


def _links(texts: DataFrame, sketches: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (id, leader) between near duplicates among ``sketches`` (id, size, bands)."""
    bands = sketches.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").count().where("count > 1").select("band")
    # The document that meets others most often comes closest to being what the others were copied from.
    ranks = bands.join(shared, "band").groupBy("id").agg((-F.count("*")).alias("rank"), F.collect_list("band").alias("shared"))
    # A band that no other document has leads nowhere and becomes NULL.
    candidates = sketches.join(ranks, "id").select(
        "id", "size", F.expr("transform(bands, b -> if(array_contains(shared, b), b, NULL))").alias("bands"),
        F.col("rank").alias("first_rank"), "rank",
    ).checkpoint()
    # Every comparison below reads these texts, which are few beside all documents.
    wanted = stored(candidates.select("id"), "candidates")
    # Spark would move a semi join below the filter's join, and shuffle all texts for it.
    texts = _perhaps_among(texts, wanted).join(wanted, "id").dropDuplicates(["id"]).checkpoint()
    schema = f"{_type(texts, 'id')}, {_type(texts, 'id', 'leader')}, similarity double"
    found = texts.select("id", F.col("id").alias("leader")).limit(0)
    for width in WIDTHS:
        # Neighbouring bands taken together, the first ones again after the last.
        runs = F.expr(f"transform(bands, (b, k) -> struct(k, slice(concat(bands, bands), k + 1, {width}) AS run))")
        members = candidates.select("id", "size", "rank", F.explode(runs).alias("of")).where("NOT exists(of.run, b -> b IS NULL)").select(
            "id", "size", "rank", F.xxhash64("of.k", "of.run").alias("bucket")
        )
        leaders = members.groupBy("bucket").agg(F.min(F.struct("rank", "id", "size")).alias("first"), F.count("*").alias("members"))
        # Sets of too different a size cannot be similar.
        pairs = members.join(
            leaders.where("members > 1").select("bucket", F.col("first.id").alias("leader"), F.col("first.size").alias("other")), "bucket"
        ).where((F.col("id") != F.col("leader")) & (F.least("size", "other") / F.greatest("size", "other") >= similarity)).select(
            "id", "leader"
        ).distinct()
        pairs = (_apart(pairs, found) if width > WIDTHS[0] else pairs).checkpoint()
        links = (
            pairs.join(texts, "id")
            .join(texts.select(F.col("id").alias("leader"), F.col("text").alias("leader_text")), "leader")
            .select("id", "leader", "text", "leader_text")
            .mapInArrow(lambda batches: _compare(batches, words), schema)
            .where(F.col("similarity") >= similarity).select("id", "leader").checkpoint()
        )
        found = found.unionByName(links)
        if width == WIDTHS[-1]:
            break
        # Those still apart from a leader lead the next buckets, where they meet the documents most like them.
        apart = _apart(pairs, found).select("id").distinct().withColumn("apart", F.lit(True))
        candidates = candidates.join(apart, "id", "left").select(
            "id", "size", "bands", "first_rank", F.when(F.col("apart"), F.xxhash64("id") % 1000 - 10**6).otherwise(F.abs("rank")).alias("rank")
        )
    joining = _cells(candidates, found).join(texts, "id").groupBy("bucket", "block", "chunk").applyInArrow(
        lambda cell: _joining_links(cell, words, similarity), found.schema
    )
    return found.unionByName(joining.distinct().checkpoint())


def _type(df: DataFrame, column: str, name: str | None = None) -> str:
    return f"{name or column} {df.schema[column].dataType.simpleString()}"


def _text_key(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def _text_classes(source: DataFrame, words: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """(id, text_key) of all rows of ``source`` (id, text), and (text_key, first_id, class_id, class_key, links) of each text.

    ``class_id`` and ``class_key`` are the smallest id of the text's class and the text that has it.
    """
    shared_dir(source.sparkSession)
    sketches = (
        source.select("id", _text_key("text").alias("text_key"), "text")
        .mapInArrow(lambda batches: _band_keys(batches, words), f"{_type(source, 'id')}, text_key binary, size int, bands array<bigint>")
        .checkpoint()
    )
    first = sketches.groupBy("text_key").agg(F.min("id").alias("first_id")).checkpoint()
    distinct = sketches.select(F.col("text_key").alias("id"), "size", "bands").dropDuplicates(["id"])
    links = _links(source.select(_text_key("text").alias("id"), "text"), distinct, words, similarity)
    counted = links.select(F.explode(F.array("id", "leader")).alias("text_key")).groupBy("text_key").agg(F.count("*").alias("links"))
    linked = connected_components(links, "id", "leader").withColumnRenamed("vertex", "text_key").join(counted, "text_key").join(
        first, "text_key"
    )
    # Texts that only rows without an id have come last.
    heads = linked.groupBy("component").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_key")).alias("head"))
    linked = linked.join(heads, "component").select("text_key", "head", "links")
    return sketches.select("id", "text_key"), first.join(linked, "text_key", "left").select(
        "text_key", "first_id", F.when(F.col("head").isNull(), F.col("first_id")).otherwise(F.col("head.first_id")).alias("class_id"),
        F.coalesce("head.text_key", "text_key").alias("class_key"), F.coalesce("links", F.lit(0)).alias("links"),
    )


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """(id, class_id, links): one row per document id; class_id is the smallest id of its class.

    A class holds the documents joined by links, directly or through others.  A link joins two texts whose sets
    of ``words``-word shingles have a Jaccard similarity of at least ``similarity``.  Words are split at ASCII
    white space, and the case of ASCII letters does not count.  A text with fewer words has one shingle of all.

    Equal texts always share a class.  NULL and empty texts are equal; other texts without a word match
    only equal ones.  Repeated rows count once, an id with several texts has the class of the one that was first seen
    with the smallest id, and rows without an id are left out.  ``links`` counts the links found at the document's text; those between equal texts do not count.
    Within a class not all links are looked for.
    Other columns are not read.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    with brief_shuffles(docs.sparkSession):
        rows, classes = _text_classes(source.where("id IS NOT NULL"), words, similarity)
    return rows.join(classes, "text_key").groupBy("id").agg(
        F.min(F.struct("first_id", "text_key", "class_id", "links")).alias("of")
    ).select(F.col("id").alias(id_column), "of.class_id", "of.links")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near-duplicate texts, that with the smallest id.

    Different texts that share an id are judged each for itself.  A row without an id is kept only if no row of its
    class has one.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    with brief_shuffles(docs.sparkSession):
        classes = _text_classes(source, 5, 0.8)[1].where("class_key = text_key")
    # Text and id in one value, so that copies of a text with different ids do not meet in one task.
    row = lambda text_key, id_name: F.concat_ws("/", F.hex(text_key), F.col(id_name).cast("string")).alias("_row")
    kept = classes.select(row(F.col("text_key"), "first_id"))
    return docs.withColumn("_row", row(_text_key(text_column), id_column)).join(kept, "_row", "left_semi").dropDuplicates(
        ["_row"]
    ).select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
