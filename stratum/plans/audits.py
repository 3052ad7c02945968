"""Data-quality reports over the raw quote table: duplicates, staleness, collisions, rule breaks.

These read the raw table as landed (repeats included) and never change it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.columns import classify_tier, parse_iso_utc, scale_billions
from stratum.market_schema import CONTRACT_NAMES
from stratum.plans.silver import landed_raw, cleaned_from_landed
from stratum.plans.star import build_dim_coin
from stratum.session import new_run_dir
from stratum.sources.tables import append_evolving, read_table

MICROS_PER_HOUR = 3_600_000_000


def whole_row(df: DataFrame) -> F.Column:
    """The whole row as one struct value (NULL fields compare equal)."""
    return F.struct(*[F.col(c) for c in df.columns])


def duplicate_quotes(raw: DataFrame) -> DataFrame:
    """Coin-date pairs with several raw rows, and how far the copies differ.

    Equal rows become one first, so whole rows are shuffled once and only their narrow fields are counted apart.
    """
    return (
        raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("id", "ingestion_date")
        .agg(
            F.sum("_copies").alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("ingestion_ts").alias("distinct_loads"),
            F.count_distinct("current_price").alias("distinct_prices"),
        )
        .where(F.col("raw_rows") >= 2)
    )


def stale_quotes(raw: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Raw rows whose source timestamp is more than ``max_hours`` older than their load."""
    lu = parse_iso_utc("last_updated")
    hours = (F.unix_micros("ingestion_ts") - F.unix_micros(lu)).cast("double") / F.lit(float(MICROS_PER_HOUR))
    return (
        raw.select("id", "ingestion_ts", lu.alias("last_updated"), hours.alias("staleness_hours"))
        .where(F.col("staleness_hours") > F.lit(max_hours))
    )


def symbol_key(c: str = "symbol") -> F.Column:
    """Ticker without surrounding white space, upper-cased."""
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def shared_values(df: DataFrame, key: F.Column, key_name: str, member: str, count_name: str,
                  list_name: str) -> DataFrame:
    """Keys used by at least two distinct members, with the members in code-point order."""
    pairs = df.select(key.alias(key_name), F.col(member).alias("_m")).where(
        F.col(key_name).isNotNull() & F.col("_m").isNotNull()
    ).distinct()
    return (
        pairs.groupBy(key_name)
        .agg(F.count(F.lit(1)).alias(count_name), F.array_sort(F.collect_list("_m")).alias(list_name))
        .where(F.col(count_name) >= 2)
    )


def sanity_violations(raw: DataFrame) -> DataFrame:
    """One row per raw row and broken rule; comparisons with NULL break no rule."""
    def rule(cond, name):
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))

    negative = None
    for c in ["current_price", "market_cap", "total_volume", "circulating_supply"]:
        cond = F.coalesce(F.col(c) < 0, F.lit(False))
        negative = cond if negative is None else negative | cond
    rules = F.array(
        rule(F.col("current_price").isNull(), "missing_price"),
        rule(negative, "negative_value"),
        rule(F.col("low_24h") > F.col("high_24h"), "low_above_high"),
        rule(F.col("market_cap") == 0, "zero_cap"),
        rule(F.col("ath") == 0, "zero_ath"),
        rule(parse_iso_utc("last_updated").isNull(), "bad_timestamp"),
    )
    broken = F.filter(rules, lambda r: r.isNotNull())
    return raw.select("id", "ingestion_ts", F.explode(broken).alias("rule"))


def null_profile(raw: DataFrame) -> DataFrame:
    """Per load date and payload column: rows and NULL count (empty text is not NULL)."""
    per_date = raw.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in CONTRACT_NAMES],
    )
    return per_date.unpivot(
        ["ingestion_date", "rows"], CONTRACT_NAMES, "column_name", "nulls"
    ).select("ingestion_date", "column_name", "rows", "nulls")


def load_audit(raw: DataFrame) -> DataFrame:
    """Raw rows per load date, newest first."""
    return raw.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("total_records")).orderBy(
        F.desc("ingestion_date")
    )


def tier_figures(raw: DataFrame) -> DataFrame:
    """Tier and cap in billions for every raw row."""
    return raw.select(
        "id", "ingestion_ts", "market_cap",
        classify_tier("market_cap").alias("market_cap_category"),
        scale_billions("market_cap").alias("market_cap_usd_bn"),
    )


def intraday_range(raw: DataFrame) -> DataFrame:
    """Open, high, low, close and distinct quote count per coin and load date."""
    priced = F.col("current_price").isNotNull()
    order = F.when(priced, F.struct("ingestion_ts", "current_price"))
    return raw.groupBy("id", "ingestion_date").agg(
        F.count_distinct(whole_row(raw)).alias("quotes"),
        F.min_by("current_price", order).alias("open_price"),
        F.max("current_price").alias("high_price"),
        F.min("current_price").alias("low_price"),
        F.max_by("current_price", order).alias("close_price"),
    )


# Entries: each takes a session and the folder of landed tables.


def duplicate_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coin-date pairs with more than one raw row."""
    return duplicate_quotes(landed_raw(spark, data_dir))


def stale_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quotes more than a day older than their load."""
    return stale_quotes(landed_raw(spark, data_dir))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers used by several coins, ignoring case and surrounding spaces."""
    return shared_values(landed_raw(spark, data_dir), symbol_key(), "symbol_key", "id", "coins", "ids")


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names shared by several coins of the coin dimension."""
    dim = build_dim_coin(cleaned_from_landed(spark, data_dir))
    return shared_values(dim, F.col("name"), "name", "coin_id", "coins", "coin_ids")


def quote_sanity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rule breaks of every raw row to a quarantine table and reads it back."""
    path = new_run_dir(spark, "quarantine_quotes")
    append_evolving(sanity_violations(landed_raw(spark, data_dir)), path)
    return read_table(spark, path, ["id", "ingestion_ts", "rule"])


def null_profile_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per load date and payload column."""
    return null_profile(landed_raw(spark, data_dir))


def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per load date."""
    return load_audit(landed_raw(spark, data_dir))


def filter_batch(spark: SparkSession, data_dir: str, date: dt.date = dt.date(2025, 1, 15)) -> DataFrame:
    """All raw rows of one load date (2025-01-15)."""
    return landed_raw(spark, data_dir).where(F.col("ingestion_date") == F.lit(date)).select(
        "id", "ingestion_ts", "ingestion_date", "market_cap", "current_price", "source"
    )


def classify_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier and size figures for every raw row."""
    return tier_figures(landed_raw(spark, data_dir))


def intraday_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLC from all raw polls."""
    return intraday_range(landed_raw(spark, data_dir))


