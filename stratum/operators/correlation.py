"""All-pairs Pearson correlation of many series, in blocks, without emitting every pair as a row.

Series are long rows (key, date, value).  They are gathered into one row per key, and keys are hashed into ``B`` blocks.
Each key goes to the ``B`` block pairs it belongs to, and each block pair is one pandas task: it lays its two blocks out as
key-by-date matrices and computes every pair's correlation over the dates both have with a handful of matrix products, a
few hundred keys against a block at a time.  Only pairs passing the thresholds leave the task.

The number of pairs grows with the square of the number of keys.  What is sent grows with keys times blocks, so blocks are
as large as a task's memory allows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import stored

LINK_SCHEMA = "id_a string, id_b string, common_dates bigint, correlation double"
#: Values in the matrix of one block, at most: 32 MB.
BLOCK_VALUES = 4_000_000
#: Keys compared with a whole block at a time.
STRIP = 256


def _pair_links(min_common: int, min_corr: float | None, connecting: bool):
    # Spark sends functions defined in here whole, so workers need not have this package installed.
    def correlations(x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shared dates and correlation of every row of ``x`` with every row of ``y``; values are 0 where a date is missing."""
        n = has_x @ has_y.T
        sx, sy = x @ has_y.T, has_x @ y.T
        sxx, syy = (x * x) @ has_y.T, has_x @ (y * y).T
        with np.errstate(invalid="ignore", divide="ignore"):
            var_x, var_y = sxx - sx * sx / n, syy - sy * sy / n
            r = (x @ y.T - sx * sy / n) / np.sqrt(var_x * var_y)
        # A series that is constant over the shared dates has no correlation, only rounding errors.
        return n, np.where((var_x > 1e-12 * sxx) & (var_y > 1e-12 * syy), r, np.nan)

    def connecting_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``linked`` of links that join two groups; ``group`` has each key's group so far and is updated."""
        found = []
        for i in np.flatnonzero(linked.any(axis=1)):
            near = np.flatnonzero(linked[i])
            own = group[rows[i]]
            others, first = np.unique(group[columns[near]], return_index=True)
            joins = others != own
            if joins.any():
                found += [(i, j) for j in near[first[joins]]]
                group[np.isin(group, others[joins])] = own
        return tuple(np.array(found, dtype=int).reshape(-1, 2).T)

    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = pdf["_k"].to_numpy(dtype=object)
        dates, at = np.unique(np.concatenate(pdf["_t"].to_list()), return_inverse=True)
        key_of = np.repeat(np.arange(len(pdf)), [len(t) for t in pdf["_t"]])
        x, has = np.zeros((len(pdf), len(dates))), np.zeros((len(pdf), len(dates)))
        x[key_of, at], has[key_of, at] = np.concatenate(pdf["_x"].to_list()), 1.0
        # Shift each series by its own mean; correlation does not change, cancellation does.
        with np.errstate(invalid="ignore"):
            x -= has * (x.sum(axis=1) / has.sum(axis=1))[:, None]

        block = pdf["_b"].to_numpy()
        left, right = np.flatnonzero(block == pdf["_lo"].iloc[0]), np.flatnonzero(block == pdf["_hi"].iloc[0])
        same = pdf["_lo"].iloc[0] == pdf["_hi"].iloc[0]
        y, has_y, group = x[right], has[right], np.arange(len(pdf))
        found = []
        for start in range(0, len(left), STRIP):
            rows = left[start:start + STRIP]
            n, r = correlations(x[rows], has[rows], y, has_y)
            keep = n >= min_common
            if min_corr is not None:
                keep &= (r >= min_corr) & np.isfinite(r)
            if same:
                keep &= rows[:, None] < right[None, :]
            i, j = connecting_links(keep, rows, right, group) if connecting else np.nonzero(keep)
            a, b, rij = keys[rows[i]], keys[right[j]], np.minimum(r[i, j], 1.0)
            ordered = (a < b).astype(bool)
            found.append(pd.DataFrame({
                "id_a": np.where(ordered, a, b), "id_b": np.where(ordered, b, a), "common_dates": n[i, j].astype("int64"),
                "correlation": pd.Series(np.where(np.isfinite(rij), rij, np.nan), dtype="float64"),
            }))
        return pd.concat(found) if found else pd.DataFrame(columns=["id_a", "id_b", "common_dates", "correlation"])

    return links


def correlated_pairs(series: DataFrame, key: str, date: str, value: str, min_common: int,
                     min_corr: float | None, block_size: int = 256, connecting: bool = False) -> DataFrame:
    """Pairs of keys whose values correlate by at least ``min_corr`` over ``min_common`` shared dates.

    ``min_corr=None`` keeps every pair with ``min_common`` shared dates, correlation NULL where undefined.  ``connecting``
    leaves out pairs whose keys other pairs of their task connect already: the rest has the same connected components, and a
    task returns fewer pairs than it has keys, however many are alike.
    """
    x = F.col(value).cast("double")
    gathered = series.where(F.col(key).isNotNull() & F.col(date).isNotNull() & x.isNotNull() & ~F.isnan(x)).groupBy(
        F.col(key).alias("_k")
    ).agg(F.collect_list(F.struct(F.unix_date(date).alias("t"), x.alias("x"))).alias("_s"))
    vectors = stored(gathered.select("_k", F.col("_s.t").alias("_t"), F.col("_s.x").alias("_x")), "series")
    keys, dates = vectors.agg(F.count("*"), F.max(F.size("_t"))).first()
    largest = max(1, min(block_size, BLOCK_VALUES // (dates or 1)))
    # A few blocks at least, so that small inputs also spread over tasks.
    blocks = max(1, -(-keys // largest), min(8, -(-keys // 256)))
    placed = vectors.withColumn("_b", F.pmod(F.xxhash64("_k"), F.lit(blocks)).cast("int"))
    spread = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "_k", "_t", "_x", "_b",
        F.least("_b", "_other").alias("_lo"), F.greatest("_b", "_other").alias("_hi"),
    )
    return spread.groupBy("_lo", "_hi").applyInPandas(_pair_links(min_common, min_corr, connecting), LINK_SCHEMA)
