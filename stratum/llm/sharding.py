"""Even shards of a corpus by vector bin packing: bytes, tokens and rows are balanced together.

The groups that stay together are the copies of one text.  They are gathered in a bounded number of bundles by a hash of
the text; only large groups are items of their own, and only a group that is more than a whole shard is cut.  The items, each a
vector of bytes, tokens and rows, are placed one by one, the largest first, in the shard where the dot product of the item with
the room that is left is highest.  Then the fullest and the emptiest shard exchange items as long as that evens out their
bytes.  The driver sees the items' sums only, so its work does not follow the corpus.  Words stand for tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.session import shared_dir

BUNDLES = 8192
#: A group with more than this part of a shard's bytes, tokens or rows is an item of its own.
LARGE = 1 / 256
#: Rows that are numbered together.
NUMBERED_ROWS = 50_000


def place_items(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item (a row of sizes).  Every shard has the same capacity in each dimension."""
    scaled = items / np.maximum(items.sum(axis=0), 1)
    room = np.full((shards, items.shape[1]), 1 / shards)
    chosen = np.zeros(len(items), np.int64)
    for k in np.argsort(-scaled.max(axis=1), kind="stable"):
        fits = (room >= scaled[k]).all(axis=1)
        score = np.where(fits, room @ scaled[k], -np.inf)
        # Towards the end an item may fit nowhere; it goes where the fullest dimension has the most room.
        chosen[k] = score.argmax() if fits.any() else (room - scaled[k]).min(axis=1).argmax()
        room[chosen[k]] -= scaled[k]
    return chosen


def even_out(sizes: np.ndarray, chosen: np.ndarray, shards: int, steps: int = 2000) -> np.ndarray:
    """``chosen`` after exchanges of one item, or of one for none, between the shards with the most and the least bytes."""
    chosen = chosen.copy()
    total = np.bincount(chosen, sizes, shards)
    for _ in range(steps):
        most, least = int(total.argmax()), int(total.argmin())
        gap = total[most] - total[least]
        given, taken = np.flatnonzero(chosen == most), np.append(np.flatnonzero(chosen == least), -1)
        back = np.where(taken < 0, 0, sizes[taken])
        taken, back = taken[np.argsort(back, kind="stable")], np.sort(back, kind="stable")
        # For each item that could go, the one that comes back should be smaller by half the gap.
        place = np.searchsorted(back, sizes[given] - gap / 2)
        pairs = [(given, np.clip(place + k, 0, len(back) - 1)) for k in (-1, 0)]
        item, other = (np.concatenate(side) for side in zip(*pairs))
        left = np.abs(gap - 2 * (sizes[item] - back[other]))
        if not len(left) or left.min() >= gap:
            break
        best = left.argmin()
        moved = sizes[item[best]] - back[other[best]]
        chosen[item[best]] = least
        if taken[other[best]] >= 0:
            chosen[taken[other[best]]] = most
        total[most] -= moved
        total[least] += moved
    return chosen


def shard(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row: ``size`` is the text's UTF-8 bytes and 1; NULL texts are empty.

    Copies of a text share a shard unless they are more than a whole one, which are cut into portions (by a hash of the id).  ``slot`` numbers a shard's rows from 0 without gaps.  Repeated rows have a slot each.  Other
    columns are not read.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.size(F.split(text, " ")).cast("long").alias("tokens"),
        F.md5(text.cast("binary")).alias("text_key"),
    ).checkpoint()
    measures = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*measures).first()
    if not total["rows"]:
        return rows.select(F.col("id").alias(id_column), "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    filled = F.greatest(*(F.col(m) * shards / total[m] for m in ("size", "tokens", "rows")))
    # At most 3 * shards / LARGE groups can be so large, so the hint below is bounded.
    large = rows.groupBy("text_key").agg(*measures).select("text_key", filled.alias("filled")).where(F.col("filled") > LARGE).select(
        "text_key", F.when(F.col("filled") <= 1, 1).otherwise(F.ceil(F.col("filled") / LARGE)).alias("portions")
    )
    items = rows.join(F.broadcast(large), "text_key", "left").withColumn(
        "item",
        F.when(F.col("portions").isNull(), F.pmod(F.xxhash64("text_key"), F.lit(BUNDLES)).cast("string")).otherwise(
            F.concat_ws("-", "text_key", F.pmod(F.xxhash64("id"), "portions"))
        ),
    )
    sums = items.groupBy("item").agg(*measures).toPandas()
    sizes = sums[["size", "tokens", "rows"]].to_numpy(float)
    sums["shard"] = even_out(sizes[:, 0], place_items(sizes, shards), shards)
    placed = docs.sparkSession.createDataFrame(sums[["item", "shard"]], "item string, shard int")
    chunks = max(1, total["rows"] // NUMBERED_ROWS)
    sharded = items.join(F.broadcast(placed), "item").withColumn("chunk", F.pmod(F.xxhash64("id", "text_key"), F.lit(chunks)))
    counts = sharded.groupBy("shard", "chunk").agg(F.count("*").alias("rows"))
    first = F.sum("rows").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("rows")
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("id")) - 1
    return (
        sharded.withColumn("within", within)
        .join(counts.select("shard", "chunk", first.alias("first")), ["shard", "chunk"])
        .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, which have nearly equal tokens and rows too."""
    sharded = shard(spark.read.parquet(f"{folder}/documents.parquet"), 8)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
