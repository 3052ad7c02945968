"""Choosing one row per key, and top-n rows per group.

Both use ``row_number`` filtered by a literal limit.  Spark plans that with a partial group limit
(``WindowGroupLimit``) ahead of the shuffle, so each task keeps only the top rows of every key
before anything moves: a key that holds a large share of the rows (a coin polled all day) is
reduced to one row per task, as a map-side combine would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order_by``, then in the remaining columns.

    NULL ranks lowest in every ordering column.  The remaining columns break any tie, so the
    choice is deterministic however the input is partitioned.
    """
    columns = list(columns or df.columns)
    carried = [c for c in columns if c not in keys and c not in order_by]
    order = [F.col(c).desc_nulls_last() for c in list(order_by) + carried]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).select(*columns)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    position: str = "position",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order_by`` order, numbered from 1 in ``position``."""
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)
