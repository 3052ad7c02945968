"""Dashboard result tables and measure slices, each a small DataFrame over the star.

The dashboard has a column chart (mean price versus peak per coin name), two cards (total market
cap, top coin) and a donut (market cap per current tier); selecting a slice of one visual filters
the others.  All figures span every load date unless a date filter is passed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.columns import exact_sum
from stratum.plans.measures import default_sums, measure_matrix, measures_present, slice_measures
from stratum.plans.star import Star, landed_star

TIER = "market_cap_category"


def ath_by_coin(star: Star, filters=None) -> DataFrame:
    """Column chart: mean price versus peak per coin name, highest first."""
    df = slice_measures(star, ["name"], filters, ["avg_price_vs_ath_pct"])
    return measures_present(df, ["avg_price_vs_ath_pct"]).orderBy(F.desc("avg_price_vs_ath_pct"))


def total_cap(star: Star) -> DataFrame:
    """Card: total market cap over every fact row."""
    return star.fact.agg(exact_sum("market_cap").alias("total_market_cap"))


def top_coin(star: Star, filters=None) -> DataFrame:
    """Card: the coin name with the largest total market cap (one row, NULLs when none)."""
    df = slice_measures(star, [], filters, ["top_coin"])
    return df.select("top_coin", F.col("top_coin_market_cap").alias("total_market_cap"))


def cap_by_tier(star: Star, filters=None) -> DataFrame:
    """Donut: total market cap per current tier, largest first."""
    df = slice_measures(star, [TIER], filters, ["total_market_cap"])
    return measures_present(df, ["total_market_cap"]).orderBy(F.desc("total_market_cap"))


# Entries: each takes a session and the folder of landed tables.


def report_ath_by_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price as a percent of all-time high per coin name."""
    return ath_by_coin(landed_star(spark, data_dir))


def report_total_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total market cap over all history."""
    return total_cap(landed_star(spark, data_dir))


def report_top_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name with the largest total market cap."""
    return top_coin(landed_star(spark, data_dir))


def report_cap_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market cap by current tier."""
    return cap_by_tier(landed_star(spark, data_dir))


def report_cap_by_tier_on_date(
    spark: SparkSession, data_dir: str, date: dt.date = dt.date(2025, 3, 31)
) -> DataFrame:
    """Market cap by current tier for one load date (2025-03-31)."""
    return cap_by_tier(landed_star(spark, data_dir), {"ingestion_date": [date]})


def report_cross_filter_coin(spark: SparkSession, data_dir: str, name: str = "Aurelia") -> DataFrame:
    """Donut after selecting the coin name Aurelia."""
    return cap_by_tier(landed_star(spark, data_dir), {"name": [name]})


def report_cross_filter_tier(spark: SparkSession, data_dir: str, tier: str = "Mid Cap") -> DataFrame:
    """Column chart after selecting the Mid Cap slice."""
    return ath_by_coin(landed_star(spark, data_dir), {TIER: [tier]})


def total_market_cap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total market cap per calendar month."""
    df = slice_measures(landed_star(spark, data_dir), ["year", "month"], None, ["total_market_cap"])
    return measures_present(df, ["total_market_cap"])


def total_volume_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total 24h volume per current tier."""
    df = slice_measures(landed_star(spark, data_dir), [TIER], None, ["total_volume_24h"])
    return measures_present(df, ["total_volume_24h"])


def top_coin_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top coin name per calendar month."""
    df = slice_measures(landed_star(spark, data_dir), ["year", "month"], None, ["top_coin"])
    return df.where(F.col("top_coin").isNotNull()).select(
        "year", "month", "top_coin", F.col("top_coin_market_cap").alias("total_market_cap")
    )


def avg_price_change_7d_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 7-day change per day of week."""
    return slice_measures(
        landed_star(spark, data_dir), ["day_of_week", "day_name"], None, ["avg_price_change_7d"]
    )


def avg_price_vs_ath_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price versus peak per calendar quarter."""
    df = slice_measures(landed_star(spark, data_dir), ["year", "quarter"], None, ["avg_price_vs_ath_pct"])
    return measures_present(df, ["avg_price_vs_ath_pct"])


def large_cap_dominance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large-cap dominance per calendar month."""
    return slice_measures(landed_star(spark, data_dir), ["year", "month"], None, ["large_cap_dominance_pct"])


def large_cap_dominance_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large-cap dominance per current tier; its own tier filter replaces the slice."""
    return slice_measures(landed_star(spark, data_dir), [TIER], None, ["large_cap_dominance_pct"])


def slice_measures_weekend(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Four measures by weekend flag and current tier, for load dates in 2025."""
    names = ["total_market_cap", "avg_price_vs_ath_pct", "avg_price_change_7d", "large_cap_dominance_pct"]
    df = slice_measures(landed_star(spark, data_dir), ["is_weekend", TIER], {"year": [year]}, names)
    return measures_present(df, names)


def default_sums_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric fact column summed per load date."""
    return default_sums(landed_star(spark, data_dir).fact)


def measure_matrix_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All measures by calendar period and current tier, with subtotals and grand totals."""
    return measure_matrix(landed_star(spark, data_dir))
