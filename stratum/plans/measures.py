"""The model's measures, evaluated under grouping and filters over the star.

Measures: total market cap, total 24h volume, mean price versus peak, top coin (by name), mean
7-day change, and large-cap dominance.  Tiers come from the coin dimension, so each coin's
*current* tier applies to all of its history, and no measure has date logic of its own.

Plan: join the date dimension (one row per day, broadcast) only when a date attribute is named,
pre-aggregate the fact by coin and the named fact/date keys (combined map-side, so a coin with a
large share of rows is reduced before the shuffle), join the coin dimension to those partial
sums, and finish the aggregation.  The large fact is never joined to the coin dimension row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.columns import exact_sum, share_pct
from stratum.market_schema import DIM_COIN_COLUMNS, DIM_DATE_COLUMNS, FACT_COLUMNS, LARGE_CAP
from stratum.plans.star import Star

COIN_ATTRS = [c for c in DIM_COIN_COLUMNS if c != "coin_id"]
DATE_ATTRS = [c for c in DIM_DATE_COLUMNS if c not in ("ingestion_date", "date_id")]
TIER = "market_cap_category"

MEASURES = [
    "total_market_cap",
    "total_volume_24h",
    "avg_price_vs_ath_pct",
    "avg_price_change_7d",
    "large_cap_dominance_pct",
    "top_coin",
]

Filters = Mapping[str, Sequence]


def _isin(name: str, values: Sequence) -> Column:
    vals = [v for v in values if v is not None]
    cond = F.col(name).isin(vals) if vals else F.lit(False)
    if len(vals) != len(values):
        cond = cond | F.col(name).isNull()
    return cond


def _where(df: DataFrame, filters: Filters, names: Sequence[str]) -> DataFrame:
    for name in names:
        df = df.where(_isin(name, filters[name]))
    return df


def _partials(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        exact_sum("market_cap").alias("_cap"),
        exact_sum("total_volume").alias("_vol"),
        F.sum("price_vs_ath_pct").alias("_ath_sum"),
        F.count("price_vs_ath_pct").alias("_ath_n"),
        F.sum("price_change_pct_7d").alias("_chg_sum"),
        F.count("price_change_pct_7d").alias("_chg_n"),
    )


def mean_of(total: str, n: str) -> Column:
    """The mean over several partial sums; NULL where nothing was counted."""
    return F.try_divide(F.sum(total), F.sum(n).cast("double"))


def _nullsafe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return _join_single(left, right)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_r_{k}" for k in keys])


def _join_single(left: DataFrame, one_row: DataFrame) -> DataFrame:
    # Attach a one-row aggregate to every row through an equi-join on a constant key.
    a = left.withColumn("_one", F.lit(1))
    b = F.broadcast(one_row.withColumn("_one", F.lit(1)))
    return a.join(b, "_one", "left").drop("_one")


def summed_by_coin(star: Star, coin_attrs: Sequence[str], date_attrs: Sequence[str] = ()) -> DataFrame:
    """Partial sums of the fact per coin and ``date_attrs``, with the coin's current ``coin_attrs``."""
    rows = star.fact
    if date_attrs:
        rows = rows.join(F.broadcast(star.dim_date.select("ingestion_date", *date_attrs)), "ingestion_date")
    return _partials(rows, ["coin_id", *date_attrs]).join(star.dim_coin.select("coin_id", *coin_attrs), "coin_id", "left")


def measure_matrix(star: Star) -> DataFrame:
    """All measures per month, year and over all history, for each tier and for all tiers together.

    Rolled-up columns are NULL: ``month`` for a year, both for all history, the tier for all tiers.  Sums per name are made for
    all levels at once and then put together, so the fact is read once.  The dominance of a cell compares the Large Cap coins
    of its period with the cell.
    """
    period = ["year", "month"]
    levels = [[*upto, *tier, "name"] for upto in (period, period[:1], []) for tier in ([TIER], [])]
    named = summed_by_coin(star, [TIER, "name"], period).groupingSets([[F.col(c) for c in level] for level in levels], *period, TIER, "name").agg(
        F.grouping(TIER).alias("all_tiers"), *[F.sum(c).alias(c) for c in ("_cap", "_vol", "_ath_sum", "_ath_n", "_chg_sum", "_chg_n")],
        F.sum(F.when(F.col(TIER) == LARGE_CAP, F.col("_cap"))).alias("_large"),
    )
    ranked = F.when(F.col("name").isNotNull() & F.col("_cap").isNotNull(), F.struct((-F.col("_cap")).alias("c"), F.col("name").alias("name")))
    cells = named.groupBy(*period, TIER, "all_tiers").agg(
        F.sum("_cap").cast("decimal(38,0)").alias("total_market_cap"), F.sum("_vol").cast("decimal(38,0)").alias("total_volume"),
        mean_of("_ath_sum", "_ath_n").alias("avg_price_vs_ath_pct"), mean_of("_chg_sum", "_chg_n").alias("avg_price_change_7d"),
        F.min(ranked).getField("name").alias("top_coin"), F.sum("_large").alias("_large"),
    )
    large = F.max(F.when(F.col("all_tiers") == 1, F.col("_large"))).over(Window.partitionBy(*period))
    return cells.withColumn("_large", large).select(
        *period, TIER, "total_market_cap", "total_volume", "avg_price_vs_ath_pct", "avg_price_change_7d", "top_coin",
        share_pct("_large", "total_market_cap", None).alias("large_cap_dominance_pct"),
    )


def slice_measures(
    star: Star,
    by: Sequence[str] = (),
    filters: Filters | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Measures per group of ``by`` (fact, coin or calendar attributes) under ``filters``.

    ``filters`` maps a column to the values it may take (None matches NULL).  Large-cap dominance
    replaces any tier filter or tier grouping in its numerator, and keeps every other filter and key.
    Fact rows without a coin or date dimension row fall into a NULL group.
    """
    by = list(by)
    filters = dict(filters or {})
    unknown = [m for m in measures if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures {unknown}")

    fact_keys = [c for c in by if c in FACT_COLUMNS]
    date_keys = [c for c in by if c in DATE_ATTRS]
    coin_keys = [c for c in by if c in COIN_ATTRS]
    fact_filters = [c for c in filters if c in FACT_COLUMNS]
    date_filters = [c for c in filters if c in DATE_ATTRS]
    coin_filters = [c for c in filters if c in COIN_ATTRS]
    stray = [c for c in list(by) + list(filters) if c not in FACT_COLUMNS + DATE_ATTRS + COIN_ATTRS]
    if stray:
        raise ValueError(f"unknown columns {stray}")

    rows = _where(star.fact, filters, fact_filters)
    date_needed = list(dict.fromkeys(date_keys + date_filters))
    if date_needed:
        # By the date itself, which partitions the stored fact: a calendar filter then skips partitions.
        dates = F.broadcast(star.dim_date.select("ingestion_date", *date_needed))
        rows = _where(rows.join(dates, "ingestion_date", "left"), filters, date_filters)

    other_keys = fact_keys + date_keys
    wants_top = "top_coin" in measures
    wants_dom = "large_cap_dominance_pct" in measures
    coin_needed = list(
        dict.fromkeys(coin_keys + coin_filters + (["name"] if wants_top else []) + ([TIER] if wants_dom else []))
    )
    if coin_needed:
        per_coin = _partials(rows, ["coin_id"] + other_keys)
        coins = star.dim_coin.select("coin_id", *coin_needed)
        base = per_coin.join(coins, "coin_id", "left")
    else:
        base = _partials(rows, other_keys)
    scoped = _where(base, filters, coin_filters)

    aggs = []
    if "total_market_cap" in measures:
        aggs.append(F.sum("_cap").alias("total_market_cap"))
    if "total_volume_24h" in measures:
        aggs.append(F.sum("_vol").alias("total_volume_24h"))
    if "avg_price_vs_ath_pct" in measures:
        aggs.append(mean_of("_ath_sum", "_ath_n").alias("avg_price_vs_ath_pct"))
    if "avg_price_change_7d" in measures:
        aggs.append(mean_of("_chg_sum", "_chg_n").alias("avg_price_change_7d"))
    if wants_dom:
        aggs.append(F.sum("_cap").alias("_denominator"))
        if TIER not in by and TIER not in filters:
            aggs.append(F.sum(F.when(F.col(TIER) == LARGE_CAP, F.col("_cap"))).alias("_numerator"))
    if aggs:
        result = scoped.groupBy(*by).agg(*aggs)
    elif by:
        result = scoped.select(*by).distinct()
    else:
        result = scoped.sparkSession.range(1).drop("id")  # one row for the figures joined below

    outer = [c for c in by if c != TIER]
    dominance = share_pct("_numerator", "_denominator", None).alias("large_cap_dominance_pct")
    if wants_dom and TIER not in filters:
        # The groups themselves hold the Large Cap sums, so the fact is not summed again for them.
        if TIER in by:
            large = F.max(F.when(F.col(TIER) == LARGE_CAP, F.col("_denominator"))).over(Window.partitionBy(*outer))
            result = result.withColumn("_numerator", large)
        result = result.select("*", dominance).drop("_numerator", "_denominator")
    elif wants_dom:
        numer = _where(base, filters, [c for c in coin_filters if c != TIER])
        numer = numer.where(F.col(TIER) == LARGE_CAP).groupBy(*outer).agg(F.sum("_cap").alias("_numerator"))
        result = _nullsafe_join(result, numer, outer)
        result = result.select("*", dominance).drop("_numerator", "_denominator")

    if wants_top:
        named = scoped.where(F.col("name").isNotNull()).groupBy(*by, "name").agg(F.sum("_cap").alias("_total"))
        named = named.where(F.col("_total").isNotNull())
        w = Window.partitionBy(*by).orderBy(F.desc("_total"), F.asc("name")) if by else Window.orderBy(
            F.desc("_total"), F.asc("name")
        )
        top = (
            named.withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1")
            .select(*by, F.col("name").alias("top_coin"), F.col("_total").alias("top_coin_market_cap"))
        )
        result = _nullsafe_join(result, top, by) if by else _join_single(result, top.agg(
            F.max("top_coin").alias("top_coin"), F.max("top_coin_market_cap").alias("top_coin_market_cap")
        ))

    ordered = [c for c in MEASURES if c in measures]
    extra = ["top_coin_market_cap"] if wants_top else []
    return result.select(*by, *ordered, *extra)


def measures_present(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drops groups whose named measures are all NULL."""
    cond = None
    for m in measures:
        c = F.col(m).isNotNull()
        cond = c if cond is None else cond | c
    return df.where(cond)


def default_sums(fact: DataFrame, by: Sequence[str] = ("ingestion_date",)) -> DataFrame:
    """Each numeric fact column summed per group: longs exactly as decimal(38,0), doubles as doubles."""
    from stratum.market_schema import FACT_NUMERIC

    aggs = [
        exact_sum(c).alias(c) if c in ("market_cap", "total_volume") else F.sum(c).alias(c)
        for c in FACT_NUMERIC
    ]
    return fact.groupBy(*by).agg(*aggs)
