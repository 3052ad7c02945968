"""Small relational helpers: renaming projections, key lookups against a dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Selects columns in the given order, renaming each ``source -> target``; others are dropped."""
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def lookup_key(df: DataFrame, dim: DataFrame, on: str, key: str, few_rows: bool = True) -> DataFrame:
    """Attaches ``dim.key`` to each row by ``on``; rows without a match keep a NULL key.

    ``few_rows`` broadcasts the dimension; pass it only for a dimension with a known bound, such
    as a calendar (one row per day).
    """
    keys = dim.select(on, key)
    return df.join(F.broadcast(keys) if few_rows else keys, on, "left")
