"""Upserting date partitions from a micro-batch, safe to stop at any time and replay.

Each micro-batch touches a few load dates.  Their stored partitions are read, merged with the batch and
staged beside the stream's progress; only then does dynamic partition overwrite replace them, so every
other date keeps its files.  Spark replays a micro-batch that was stopped.  If its staged rows are
complete, the table may have lost partitions half way, and the staged rows are written again; if not,
the table is still as the micro-batch before left it, and the merge starts anew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.tables import overwrite_partitions, path_exists, read_table


def stored_partitions(spark: SparkSession, path: str, date_col: str, dates: Sequence,
                      columns: Sequence[str], schema=None) -> DataFrame | None:
    """The stored rows of the given dates, or None when the table does not exist yet."""
    stored = read_table(spark, path, columns, schema=schema)
    if stored is None:
        return None
    return stored.select(*columns).where(on_dates(date_col, dates))


def on_dates(date_col: str, dates: Sequence) -> Column:
    """Whether a row belongs to one of ``dates``, where None stands for rows without a date."""
    known = F.coalesce(F.col(date_col).isin([d for d in dates if d is not None]), F.lit(False))
    return known | F.col(date_col).isNull() if None in dates else known


def upsert_partitions(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    path: str,
    staged: str,
    date_col: str,
    dates: Sequence,
    columns: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    schema=None,
) -> None:
    """Rewrites the partitions of ``dates``, which cover those of the batch, with ``merge(stored ∪ batch)``.

    ``staged`` is a folder of this stream and table alone, inside the stream's checkpoint: who starts the
    stream afresh by another checkpoint must not find rows there.  It holds the last micro-batch's result.
    """
    if not dates:
        return
    if not _is_staged(spark, staged, batch_id):
        current = stored_partitions(spark, path, date_col, dates, columns, schema)
        combined = batch.select(*columns) if current is None else current.unionByName(batch.select(*columns))
        merge(combined).withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(staged)
    overwrite_partitions(spark.read.parquet(staged).drop("_batch"), path, [date_col], observe=False)


def _is_staged(spark: SparkSession, staged: str, batch_id: int) -> bool:
    # Spark writes this marker after all files of a table are in place, and deletes it before it replaces them.
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        return False
    return not spark.read.parquet(staged).where(F.col("_batch") == batch_id).isEmpty()
