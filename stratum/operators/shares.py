"""A value's share of its group total, without a window over the whole group.

A window partitioned by date would put each date in one task.  Instead the totals are an
aggregation (combined map-side) and come back to the rows through a join.  When the caller knows
the groups are few (one per calendar day) the totals are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.columns import exact_sum, share_pct


def group_totals(df: DataFrame, value: str, by: Sequence[str], total: str = "_total") -> DataFrame:
    """Exact total of a long column per group."""
    return df.groupBy(*by).agg(exact_sum(value).alias(total))


def share_of_total(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    out: str,
    digits: int | None = 4,
    few_groups: bool = True,
) -> DataFrame:
    """Adds ``out`` = ``value`` / group total of ``value`` × 100.

    A NULL value, a NULL group key, or a zero or NULL total gives NULL.  ``few_groups`` broadcasts
    the totals; pass it only when the number of groups is bounded (for example one row per day).
    The join is a plain equi-join on keys the totals hold once each, so when a query does not use
    ``out`` the optimizer removes the join and the totals altogether.
    """
    totals = df.groupBy(*[F.col(c).alias(f"_by_{c}") for c in by]).agg(
        exact_sum(value).alias("_total")
    )
    if few_groups:
        totals = F.broadcast(totals)
    cond = [F.col(c) == F.col(f"_by_{c}") for c in by]
    joined = df.join(totals, cond, "left")
    return joined.select(
        *df.columns,
        share_pct(value, "_total", digits).alias(out),
    )
