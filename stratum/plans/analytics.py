"""Market analytics over the cleaned table: per-coin series, daily cross-sections, estimates.

Per-coin windows partition by coin over cleaned rows, which hold at most one row per coin and
day, so a window's partition is bounded by the number of calendar days however many times a coin
was polled.  Daily figures are aggregations (combined map-side) rather than windows over a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.columns import exact_sum
from stratum.market_schema import TIERS
from stratum.operators.dedup import top_n_per_group
from stratum.plans.silver import cleaned_from_landed



def _by_coin() -> Window:
    """The same coin's rows in date order."""
    return Window.partitionBy("id").orderBy("ingestion_date")


def _calendar_window(days: int) -> Window:
    """The same coin's rows from ``days - 1`` days before the row's date up to that date."""
    return Window.partitionBy("id").orderBy(F.unix_date("ingestion_date")).rangeBetween(-(days - 1), 0)


def with_previous(silver: DataFrame, *cols: str) -> DataFrame:
    """Adds ``previous_<col>`` from the same coin's latest earlier row, and ``previous_date``."""
    extra = [F.lag(c).over(_by_coin()).alias(f"previous_{c}") for c in cols]
    return silver.select("*", F.lag("ingestion_date").over(_by_coin()).alias("previous_date"), *extra)


def lifetimes(silver: DataFrame) -> DataFrame:
    """First and last date, days observed and longest gap per coin."""
    gaps = silver.select(
        "id", "ingestion_date",
        F.datediff("ingestion_date", F.lag("ingestion_date").over(_by_coin())).alias("_gap"),
    )
    return gaps.groupBy("id").agg(
        F.min("ingestion_date").alias("first_seen"),
        F.max("ingestion_date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_observed"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )


def tier_changes(silver: DataFrame) -> DataFrame:
    """Each change of tier between a coin's consecutive observed dates."""
    prev = with_previous(silver.select("id", "ingestion_date", "market_cap_category"), "market_cap_category")
    return prev.where(
        F.col("previous_date").isNotNull()
        & ~F.col("market_cap_category").eqNullSafe(F.col("previous_market_cap_category"))
    ).select(
        "id", "ingestion_date", "previous_date",
        F.col("previous_market_cap_category").alias("from_tier"),
        F.col("market_cap_category").alias("to_tier"),
    )


def rank_changes(silver: DataFrame) -> DataFrame:
    """Change in reported rank since the coin's previous observed date (positive moved up)."""
    prev = with_previous(silver.select("id", "ingestion_date", "market_cap_rank"), "market_cap_rank")
    return prev.where(F.col("previous_date").isNotNull()).select(
        "id", "ingestion_date", "market_cap_rank",
        F.col("previous_market_cap_rank").alias("previous_rank"),
        (F.col("previous_market_cap_rank") - F.col("market_cap_rank")).alias("rank_change"),
    )


def snapshot_membership_changes(silver: DataFrame) -> DataFrame:
    """Coins entering or leaving the snapshot against the previous observed date.

    Observed dates are numbered in one small frame (one row per day, broadcast); each coin's own
    previous and next dates come from a per-coin window, so no anti-join over all rows is needed.
    """
    days = silver.select("ingestion_date").distinct()
    order = Window.orderBy("ingestion_date")
    nav = F.broadcast(days.select(
        "ingestion_date",
        F.lag("ingestion_date").over(order).alias("_prev_obs"),
        F.lead("ingestion_date").over(order).alias("_next_obs"),
    ))
    own = silver.select(
        "id", "ingestion_date",
        F.lag("ingestion_date").over(_by_coin()).alias("_prev_own"),
        F.lead("ingestion_date").over(_by_coin()).alias("_next_own"),
    ).join(nav, "ingestion_date")
    entered = own.where(
        F.col("_prev_obs").isNotNull() & ~F.col("_prev_own").eqNullSafe(F.col("_prev_obs"))
    ).select("ingestion_date", "id", F.lit("entered").alias("event"))
    left = own.where(
        F.col("_next_obs").isNotNull() & ~F.col("_next_own").eqNullSafe(F.col("_next_obs"))
    ).select(F.col("_next_obs").alias("ingestion_date"), "id", F.lit("left").alias("event"))
    return entered.unionByName(left)


def rolling_average(silver: DataFrame, value: str = "current_price", days: int = 7) -> DataFrame:
    """Mean of ``value`` over the coin's rows in the trailing ``days`` calendar days."""
    w = _calendar_window(days)
    return silver.select(
        "id", "ingestion_date",
        F.avg(value).over(w).alias(f"avg_price_{days}d"),
        F.count(value).over(w).alias("observations"),
    )


def rolling_volatility(silver: DataFrame, value: str = "price_change_percentage_24h", days: int = 30) -> DataFrame:
    """Sample standard deviation of ``value`` over the trailing ``days`` calendar days."""
    w = _calendar_window(days)
    n = F.count(value).over(w)
    return silver.select(
        "id", "ingestion_date",
        F.when(n >= 2, F.stddev_samp(value).over(w)).alias(f"volatility_{days}d"),
        n.alias("observations"),
    )


def weighted_change(silver: DataFrame) -> DataFrame:
    """Market-cap-weighted and plain mean 24h change per load date."""
    used = silver.where((F.col("market_cap") > 0) & F.col("price_change_percentage_24h").isNotNull())
    cap = F.col("market_cap").cast("double")
    return used.groupBy("ingestion_date").agg(
        (F.sum(cap * F.col("price_change_percentage_24h")) / F.sum(cap)).alias("weighted_change_pct"),
        F.avg("price_change_percentage_24h").alias("plain_avg_change_pct"),
        F.count(F.lit(1)).alias("coins"),
    )


def monthly_summary(silver: DataFrame) -> DataFrame:
    """Per coin and calendar month: first and last price, extremes, mean cap and days seen."""
    priced_date = F.when(F.col("current_price").isNotNull(), F.col("ingestion_date"))
    return silver.groupBy(
        "id", F.year("ingestion_date").alias("year"), F.month("ingestion_date").alias("month")
    ).agg(
        F.min_by("current_price", priced_date).alias("first_price"),
        F.max_by("current_price", priced_date).alias("last_price"),
        F.max("high_24h").alias("max_high"),
        F.min("low_24h").alias("min_low"),
        F.avg("market_cap").alias("avg_market_cap"),
        F.count(F.lit(1)).alias("days_observed"),
    )


def concentration(silver: DataFrame, top: int = 10) -> DataFrame:
    """Herfindahl index of cap shares and the top-``top`` share per load date."""
    capped = silver.where(F.col("market_cap") > 0).select("ingestion_date", "id", "market_cap")
    totals = F.broadcast(capped.groupBy("ingestion_date").agg(
        exact_sum("market_cap").cast("double").alias("_total"),
        F.count(F.lit(1)).alias("coins"),
    ))
    shares = capped.join(totals, "ingestion_date").select(
        "ingestion_date", "id", "market_cap",
        (F.col("market_cap").cast("double") / F.col("_total") * F.lit(100.0)).alias("_share"),
    )
    hhi = shares.groupBy("ingestion_date").agg(F.sum(F.col("_share") * F.col("_share")).alias("hhi"))
    leaders = top_n_per_group(shares, ["ingestion_date"], [F.desc("market_cap"), F.asc("id")], top, "_pos")
    top_share = leaders.groupBy("ingestion_date").agg(F.sum("_share").alias(f"top{top}_share_pct"))
    return (
        hhi.join(top_share, "ingestion_date")
        .join(totals.select("ingestion_date", "coins"), "ingestion_date")
        .select("ingestion_date", "hhi", f"top{top}_share_pct", "coins")
    )


def breadth(silver: DataFrame) -> DataFrame:
    """Coins that rose, fell, stayed flat or lack a 24h change, per load date."""
    c = F.col("price_change_percentage_24h")
    return silver.groupBy("ingestion_date").agg(
        F.count_if(c > 0).alias("gainers"),
        F.count_if(c < 0).alias("losers"),
        F.count_if(c == 0).alias("unchanged"),
        F.count_if(c.isNull()).alias("unknown"),
    )


def largest_per_snapshot(silver: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest coins by cap on each load date (NULL caps last, ties by id)."""
    ranked = top_n_per_group(
        silver.select("ingestion_date", "id", "market_cap"),
        ["ingestion_date"],
        [F.col("market_cap").desc_nulls_last(), F.asc("id")],
        n,
    )
    return ranked.select("ingestion_date", "position", "id", "market_cap")


def top_coins_by_cap(silver: DataFrame, n: int) -> list[str]:
    """Ids of the ``n`` coins with the largest summed cap (ties by id); a list of at most ``n``."""
    totals = silver.groupBy("id").agg(exact_sum("market_cap").alias("_cap"))
    rows = totals.orderBy(F.col("_cap").desc_nulls_last(), F.asc("id")).limit(n).collect()
    return [r["id"] for r in rows]


def pairwise_return_correlation(silver: DataFrame, n: int = 20, min_dates: int = 3) -> DataFrame:
    """Pearson correlation of daily changes for every pair of the ``n`` largest coins.

    The ``n`` ids are a list of at most ``n`` values; their series go through the blocked
    correlation operator (one matrix task for this size), and every pair is listed, with zero
    common dates when the series never overlap.
    """
    from stratum.operators.correlation import correlated_pairs

    ids = sorted(top_coins_by_cap(silver, n))
    spark = silver.sparkSession
    pairs = spark.createDataFrame(
        [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]], "id_a string, id_b string"
    )
    series = silver.where(F.col("id").isin(ids) & F.col("price_change_percentage_24h").isNotNull())
    stats = correlated_pairs(series, "id", "ingestion_date", "price_change_percentage_24h", 0, None)
    joined = pairs.join(stats, ["id_a", "id_b"], "left")
    common = F.coalesce(F.col("common_dates"), F.lit(0)).cast("bigint")
    return joined.select(
        "id_a", "id_b", common.alias("common_dates"),
        F.when(common >= min_dates, F.col("correlation")).alias("correlation"),
    )


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def coin_versions(silver: DataFrame) -> DataFrame:
    """Type 2 history: a new version whenever symbol, name or tier changes between observed dates."""
    attrs = ["symbol", "name", "market_cap_category"]
    prev = silver.select("id", "ingestion_date", *attrs, *[F.lag(c).over(_by_coin()).alias(f"_p_{c}") for c in attrs],
                         F.lag("ingestion_date").over(_by_coin()).alias("_p_date"))
    unchanged = None
    for c in attrs:
        cond = _same(c, f"_p_{c}")
        unchanged = cond if unchanged is None else unchanged & cond
    starts = prev.withColumn("_start", F.when(F.col("_p_date").isNull() | ~unchanged, 1).otherwise(0))
    numbered = starts.withColumn(
        "version", F.sum("_start").over(_by_coin().rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    runs = numbered.groupBy("id", "version").agg(
        F.min("ingestion_date").alias("valid_from"),
        *[F.max_by(c, "ingestion_date").alias(c) for c in attrs],
    )
    by_version = Window.partitionBy("id").orderBy("version")
    nxt = F.lead("valid_from").over(by_version)
    return runs.select(
        "id", "version", "valid_from",
        F.date_sub(nxt, 1).alias("valid_to"),
        *attrs,
        nxt.isNull().alias("is_current"),
    )


def max_drawdown(silver: DataFrame) -> DataFrame:
    """Each coin's largest fall from a running peak of its daily price, in percent.

    Over the coin's priced cleaned rows in date order: the running peak is the highest price so
    far, the drawdown of a day is ``(price - peak) / peak × 100``; the result is the lowest one
    (0 when the price never fell), the first date it was reached, and the peak it fell from.
    Days whose running peak is 0 have no drawdown and are skipped.
    """
    priced = silver.where(F.col("current_price").isNotNull()).select("id", "ingestion_date", "current_price")
    running = Window.partitionBy("id").orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("current_price").over(running)
    days = priced.select(
        "id", "ingestion_date", peak.alias("peak_price"),
        (F.try_divide(F.col("current_price") - peak, peak) * F.lit(100.0)).alias("drawdown_pct"),
    )
    order = F.struct(F.col("drawdown_pct"), F.unix_date("ingestion_date"))
    return days.where(F.col("drawdown_pct").isNotNull()).groupBy("id").agg(
        F.min_by("drawdown_pct", order).alias("max_drawdown_pct"),
        F.min_by("ingestion_date", order).alias("trough_date"),
        F.min_by("peak_price", order).alias("peak_price"),
    )


def distinct_coins_by_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct coins quoted per calendar month (HyperLogLog++)."""
    return raw.groupBy(
        F.year("ingestion_date").alias("year"), F.month("ingestion_date").alias("month")
    ).agg(F.approx_count_distinct("id", rsd).alias("distinct_coins"))


def change_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the 24h change per load date."""
    c = "price_change_percentage_24h"
    q = F.percentile_approx(c, [0.1, 0.5, 0.9], accuracy)
    return (
        silver.where(F.col(c).isNotNull())
        .groupBy("ingestion_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("ingestion_date", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"))
    )


def heavy_volume_coins(silver: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Coins carrying at least ``min_share_pct`` of all volume.

    Per-coin sums are combined map-side (one row per coin leaves each task), and the grand total
    is one row, so no step holds more than the coin list.
    """
    per_coin = silver.groupBy("id").agg(exact_sum("total_volume").alias("_v"))
    total = F.broadcast(per_coin.agg(F.sum("_v").alias("_total")).withColumn("_one", F.lit(1)))
    shares = per_coin.withColumn("_one", F.lit(1)).join(total, "_one").select(
        "id", (F.try_divide(F.col("_v").cast("double"), F.col("_total").cast("double")) * F.lit(100.0)).alias("volume_share_pct")
    )
    return shares.where(F.col("volume_share_pct") >= F.lit(min_share_pct))


def tier_transition_counts(silver: DataFrame) -> DataFrame:
    """Counts of day-to-day tier moves (previous tier to this tier)."""
    prev = with_previous(silver.select("id", "ingestion_date", "market_cap_category"), "market_cap_category")
    return (
        prev.where(F.col("previous_date").isNotNull())
        .groupBy(F.col("previous_market_cap_category").alias("from_tier"), F.col("market_cap_category").alias("to_tier"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def stationary_shares(counts: list[tuple[str, str, int]], tiers=TIERS, tol: float = 1e-12,
                      max_rounds: int = 10_000) -> list[tuple[str, float, int]]:
    """Long-run shares of a tier-to-tier chain by power iteration from equal shares.

    A tier with no outgoing move stays in place.  ``counts`` is the small tier-by-tier table.
    """
    k = len(tiers)
    idx = {t: i for i, t in enumerate(tiers)}
    m = [[0.0] * k for _ in range(k)]
    for a, b, n in counts:
        if a in idx and b in idx:
            m[idx[a]][idx[b]] += n
    out_n = [sum(row) for row in m]
    p = [[(m[i][j] / out_n[i]) if out_n[i] else (1.0 if i == j else 0.0) for j in range(k)] for i in range(k)]
    shares = [1.0 / k] * k
    for _ in range(max_rounds):
        nxt = [sum(shares[i] * p[i][j] for i in range(k)) for j in range(k)]
        done = max(abs(nxt[j] - shares[j]) for j in range(k)) <= tol
        shares = nxt
        if done:
            break
    return [(tiers[i], shares[i], int(out_n[i])) for i in range(k)]


# Entries: each takes a session and the folder of landed tables.


def coin_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last observed date, days observed and longest gap per coin."""
    return lifetimes(cleaned_from_landed(spark, data_dir))


def tier_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier changes between consecutive observed dates."""
    return tier_changes(cleaned_from_landed(spark, data_dir))


def daily_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank change since the previous observed date."""
    return rank_changes(cleaned_from_landed(spark, data_dir))


def listings_and_delistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins entering or leaving the daily snapshot."""
    return snapshot_membership_changes(cleaned_from_landed(spark, data_dir))


def rolling_7d_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day moving average price."""
    return rolling_average(cleaned_from_landed(spark, data_dir), "current_price", 7)


def volatility_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-day volatility of the 24h change."""
    return rolling_volatility(cleaned_from_landed(spark, data_dir), "price_change_percentage_24h", 30)


def cap_weighted_change_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap-weighted mean 24h change per load date."""
    return weighted_change(cleaned_from_landed(spark, data_dir))


def monthly_coin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and month summary."""
    return monthly_summary(cleaned_from_landed(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Herfindahl index and top-10 share."""
    return concentration(cleaned_from_landed(spark, data_dir), 10)


def daily_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gainers, losers, unchanged and unknown."""
    return breadth(cleaned_from_landed(spark, data_dir))


def top_n_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 largest coins of each snapshot."""
    return largest_per_snapshot(cleaned_from_landed(spark, data_dir), 100)


def price_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise change correlation among the 20 largest coins."""
    return pairwise_return_correlation(cleaned_from_landed(spark, data_dir), 20)


def scd2_coin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned coin history."""
    return coin_versions(cleaned_from_landed(spark, data_dir))


def coin_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest fall from a running price peak per coin."""
    return max_drawdown(cleaned_from_landed(spark, data_dir))


def approx_distinct_coins_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct coins per month."""
    from stratum.plans.silver import landed_raw

    return distinct_coins_by_month(landed_raw(spark, data_dir))


def approx_change_quantiles_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate change percentiles per load date."""
    return change_quantiles(cleaned_from_landed(spark, data_dir))


def approx_heavy_volume_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins with at least 1% of all volume."""
    return heavy_volume_coins(cleaned_from_landed(spark, data_dir), 1.0)


def tier_transition_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run tier shares implied by observed tier moves."""
    counts = [(r["from_tier"], r["to_tier"], r["transitions"])
              for r in tier_transition_counts(cleaned_from_landed(spark, data_dir)).collect()]
    rows = stationary_shares(counts)
    return spark.createDataFrame(
        rows, "market_cap_category string, stationary_share double, transitions_from bigint"
    )
