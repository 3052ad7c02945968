"""Joining rows with one value per key where a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one in so many rows.  There are never more frequent keys than this.
FREQUENT = 1000


def join_frequent(rows: DataFrame, values: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns of ``values``, which has every ``key`` once and in ``count`` how many rows hold it.

    Rows with frequent keys meet those in a broadcast join and stay where they are; only the others are shuffled.
    ``values`` is read three times, so it should be stored.  Rows whose key is NULL are left out.
    """
    total = values.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * FREQUENT > total
    few = F.broadcast(values.where(frequent))
    return rows.join(few, key).unionByName(
        rows.join(few.select(key), key, "left_anti").join(values.where(~frequent), key)
    )
