"""The cleaned (silver) quote table: one row per coin and load date, typed, filled and enriched.

Order of work: pick the surviving raw row per (id, ingestion_date) (latest ``ingestion_ts``, then
latest parsed ``last_updated``), fill the four zero-filled columns, upper-case the ticker, parse
``last_updated``, then add the price-versus-peak, liquidity and dominance figures and the tier.
Dominance is a share of that date's kept caps, so loads always process whole dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.columns import (
    classify_tier,
    exact_sum,
    liquidity_ratio,
    normalize_symbol,
    parse_iso_utc,
    price_vs_peak,
    scale_billions,
)
from stratum.market_schema import RAW_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA, ZERO_FILLED
from stratum.operators.dedup import latest_per_key
from stratum.operators.incremental import batch_values
from stratum.operators.shares import share_of_total
from stratum.session import ensure_utc, new_run_dir
from stratum.sources.tables import (
    append_evolving,
    empty_partitions,
    overwrite_partitions,
    read_landed,
    read_table,
)

KEY = ["id", "ingestion_date"]
PARTITION = ["ingestion_date"]


def surviving_quotes(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """One raw row per (id, ingestion_date), with ``last_updated`` parsed to a UTC instant."""
    parsed = raw.select(
        *[parse_iso_utc(c).alias(c) if c == "last_updated" else F.col(c) for c in columns]
    )
    return latest_per_key(parsed, KEY, ["ingestion_ts", "last_updated"], columns)


def fill_nulls(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replaces NULL with ``value`` in ``cols`` only (missing 7d/30d changes and supplies become 0.0)."""
    return df.select(*[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in cols else F.col(c) for c in df.columns])


def enrich(kept: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """Fills, normalizes and adds the derived columns to already deduplicated rows; columns in ``added`` come last."""
    filled = fill_nulls(kept.select(*RAW_COLUMNS, *added), ZERO_FILLED).select(
        *[normalize_symbol(c).alias(c) if c == "symbol" else F.col(c) for c in [*RAW_COLUMNS, *added]],
        price_vs_peak("current_price", "ath").alias("price_vs_ath_pct"),
        liquidity_ratio("total_volume", "market_cap").alias("volume_to_market_cap_ratio"),
    )
    shared = share_of_total(filled, "market_cap", PARTITION, "market_dominance_pct", digits=4)
    return shared.select(
        *RAW_COLUMNS,
        "price_vs_ath_pct",
        "volume_to_market_cap_ratio",
        "market_dominance_pct",
        classify_tier("market_cap").alias("market_cap_category"),
        *added,
    )


def clean_quotes(raw: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """The cleaned rows for every date present in ``raw`` (whole dates).

    Columns in ``added`` are fields that the raw table gained later; they pass through from the surviving row.
    """
    return enrich(surviving_quotes(raw, [*RAW_COLUMNS, *added]), added)


@dataclass
class SilverLoad:
    """What one load of the cleaned table did."""

    status: str
    rows_read: int
    rows_kept: int
    rows_written: int
    dates: list


def load_silver(
    spark: SparkSession, raw: DataFrame, silver_path: str, existing_dates: Sequence | None = None
) -> SilverLoad:
    """Appends cleaned rows for the raw dates the table lacks; loaded dates are left as stored.

    Counts are taken while the write runs, so they describe this load, not a later recount.
    """
    from pyspark.sql import Observation

    if existing_dates is None:
        stored = read_table(spark, silver_path, schema=SILVER_SCHEMA)
        existing_dates = [] if stored is None else batch_values(stored, "ingestion_date")
    raw_dates = batch_values(raw, "ingestion_date")
    if any(d is None for d in raw_dates):
        raise ValueError("raw rows with a NULL ingestion_date cannot be loaded")
    pending = sorted(set(raw_dates) - set(existing_dates))
    if not pending:
        return SilverLoad("UP_TO_DATE", 0, 0, 0, [])
    picked = raw.where(F.col("ingestion_date").isin(pending))
    read_obs = Observation("silver_read")
    picked = picked.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    result = append_evolving(clean_quotes(picked), silver_path, PARTITION)
    rows_read = int(read_obs.get.get("rows", 0))
    status = "LOADED" if result.rows_written > 0 else "UP_TO_DATE"
    return SilverLoad(status, rows_read, result.rows_written, result.rows_written, pending)


def reload_silver_dates(
    spark: SparkSession, raw: DataFrame, silver_path: str, dates: Sequence
) -> int:
    """Rebuilds the listed dates of the cleaned table from raw rows; other dates keep their files.

    A listed date without raw rows is emptied.
    """
    picked = raw.where(F.col("ingestion_date").isin(list(dates)))
    rebuilt = clean_quotes(picked)
    present = set(batch_values(picked, "ingestion_date"))
    written = overwrite_partitions(rebuilt, silver_path, PARTITION).rows_written
    empty_partitions(spark, silver_path, "ingestion_date", [d for d in dates if d not in present])
    return written


def seed_table(df: DataFrame, path: str) -> None:
    """Stores an earlier run's cleaned table at ``path``, partitioned by date."""
    append_evolving(df.select(*SILVER_COLUMNS), path, PARTITION)


def daily_summary(silver: DataFrame) -> DataFrame:
    """Per-date spot check of the cleaned table, newest first."""
    return (
        silver.groupBy("ingestion_date")
        .agg(
            F.count(F.lit(1)).alias("total_coins"),
            scale_billions(exact_sum("market_cap")).alias("total_market_cap_usd_bn"),
            F.round(F.avg("price_vs_ath_pct"), 2).alias("avg_price_vs_ath_pct"),
            F.count_distinct("market_cap_category").alias("cap_categories"),
        )
        .orderBy(F.desc("ingestion_date"))
    )


def dominance_check(silver: DataFrame) -> DataFrame:
    """Per date: the sum of dominance shares (about 100), rows, and rows without a share."""
    return silver.groupBy("ingestion_date").agg(
        F.sum("market_dominance_pct").alias("dominance_sum"),
        F.count(F.lit(1)).alias("coins"),
        F.count_if(F.col("market_dominance_pct").isNull()).alias("coins_without_share"),
    )


# Entries: each takes a session and the folder of landed tables.


def landed_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed raw quote table, in a UTC session."""
    ensure_utc(spark)
    return read_landed(spark, data_dir, "raw_quotes")


def cleaned_from_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows of every landed raw quote, not stored."""
    return clean_quotes(landed_raw(spark, data_dir))


def refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the cleaned table from all raw quotes into a new table and reads it back."""
    path = new_run_dir(spark, "silver")
    load_silver(spark, landed_raw(spark, data_dir), path, existing_dates=[])
    return read_table(spark, path, schema=SILVER_SCHEMA).select(*SILVER_COLUMNS)


def seeded_silver(spark: SparkSession, data_dir: str) -> str:
    """A new cleaned table holding the earlier run's rows (``prior_prices``); returns its path."""
    path = new_run_dir(spark, "silver")
    seed_table(read_landed(spark, data_dir, "prior_prices"), path)
    return path


def refresh_silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends to the earlier run's cleaned table only the dates it lacks; returns the appended rows."""
    path = seeded_silver(spark, data_dir)
    load = load_silver(spark, landed_raw(spark, data_dir), path)
    stored = read_table(spark, path, schema=SILVER_SCHEMA).select(*SILVER_COLUMNS)
    return stored.where(F.col("ingestion_date").isin(load.dates)) if load.dates else stored.limit(0)


def load_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of one incremental load of the cleaned table, as counted during the load."""
    path = seeded_silver(spark, data_dir)
    load = load_silver(spark, landed_raw(spark, data_dir), path)
    rows = [
        ("new_rows", load.rows_read, load.status),
        ("deduplicated", load.rows_kept, load.status),
        ("written", load.rows_written, load.status),
    ]
    return spark.createDataFrame(rows, "stage string, rows bigint, status string")


def reload_dates(spark: SparkSession, data_dir: str, dates: Sequence | None = None) -> DataFrame:
    """Repairs the cut-short date 2024-12-13 of the earlier run's table and reads the whole table back."""
    import datetime as dt

    dates = list(dates) if dates is not None else [dt.date(2024, 12, 13)]
    path = seeded_silver(spark, data_dir)
    reload_silver_dates(spark, landed_raw(spark, data_dir), path, dates)
    return read_table(spark, path, schema=SILVER_SCHEMA).select(
        "id", "ingestion_date", "current_price", "market_cap", "market_dominance_pct",
        "market_cap_category", "ingestion_ts",
    )


def append_with_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the incremental rows carrying a new ``load_run`` column to the earlier table."""
    path = seeded_silver(spark, data_dir)
    raw = landed_raw(spark, data_dir)
    stored = read_table(spark, path)
    pending = sorted(set(batch_values(raw, "ingestion_date")) - set(batch_values(stored, "ingestion_date")))
    if pending:
        new_rows = clean_quotes(raw.where(F.col("ingestion_date").isin(pending)))
        append_evolving(new_rows.withColumn("load_run", F.lit("run-2")), path, PARTITION)
    return read_table(spark, path).select("id", "ingestion_date", "load_run")


def unprocessed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw load dates the earlier run's cleaned table lacks, with their raw row counts."""
    raw = landed_raw(spark, data_dir)
    stored = F.broadcast(read_landed(spark, data_dir, "prior_prices").select("ingestion_date").distinct())
    return (
        raw.join(stored, "ingestion_date", "left_anti")
        .groupBy("ingestion_date")
        .agg(F.count(F.lit(1)).alias("raw_rows"))
        .orderBy("ingestion_date")
    )


def late_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded date: raw coins the per-date load rule will never pick up."""
    raw = landed_raw(spark, data_dir).select("id", "ingestion_date").distinct()
    prior = read_landed(spark, data_dir, "prior_prices").select("id", "ingestion_date")
    stored = prior.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("stored_coins"))
    stored_keys = prior.distinct().withColumn("_stored", F.lit(True))
    raw_flags = raw.join(stored_keys, ["id", "ingestion_date"], "left")
    per_date = raw_flags.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("raw_coins"),
        F.count_if(F.col("_stored").isNull()).alias("late_coins"),
    )
    return stored.join(per_date, "ingestion_date", "left").select(
        "ingestion_date",
        "stored_coins",
        F.coalesce("raw_coins", F.lit(0)).cast("bigint").alias("raw_coins"),
        F.coalesce("late_coins", F.lit(0)).cast("bigint").alias("late_coins"),
    )


def silver_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date spot check of the cleaned table."""
    return daily_summary(cleaned_from_landed(spark, data_dir))


def dominance_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, checks that dominance shares add up to about 100."""
    return dominance_check(cleaned_from_landed(spark, data_dir))
