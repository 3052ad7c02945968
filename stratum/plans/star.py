"""The star schema: coin dimension (type 1), calendar dimension and the daily price fact.

``date_id`` is computed from the load date (``yyyyMMdd``) rather than looked up, because the date
dimension is built from the same dates; this drops a join without changing a row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.columns import calendar_columns, date_key
from stratum.market_schema import (
    DIM_COIN_COLUMNS,
    DIM_COIN_SCHEMA,
    DIM_DATE_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    SILVER_SCHEMA,
)
from stratum.operators.dedup import latest_per_key
from stratum.operators.incremental import batch_values
from stratum.operators.relational import project_rename
from stratum.plans.silver import cleaned_from_landed
from stratum.session import ensure_utc, new_run_dir
from stratum.sources.tables import (
    append_evolving,
    overwrite_table,
    read_landed,
    read_table,
)


COIN_FIELDS = [
    ("id", "coin_id"), ("ingestion_date", "ingestion_date"), ("symbol", "symbol"), ("name", "name"),
    ("market_cap_rank", "current_rank"), ("market_cap_category", "market_cap_category"), ("ath", "ath"),
    ("circulating_supply", "circulating_supply"), ("max_supply", "max_supply"), ("total_supply", "total_supply"),
]
FACT_FIELDS = [
    ("id", "coin_id"), ("date_id", "date_id"), ("ingestion_date", "ingestion_date"),
    ("current_price", "current_price"), ("market_cap", "market_cap"), ("total_volume", "total_volume"),
    ("high_24h", "high_24h"), ("low_24h", "low_24h"), ("price_change_24h", "price_change_24h"),
    ("price_change_percentage_24h", "price_change_percentage_24h"),
    ("price_change_percentage_7d_in_currency", "price_change_pct_7d"),
    ("price_change_percentage_30d_in_currency", "price_change_pct_30d"),
    ("price_vs_ath_pct", "price_vs_ath_pct"), ("volume_to_market_cap_ratio", "volume_to_market_cap_ratio"),
    ("market_dominance_pct", "market_dominance_pct"),
]


def coin_rows(silver: DataFrame) -> DataFrame:
    """Cleaned rows in dimension shape, keeping the load date for ordering."""
    return project_rename(silver, COIN_FIELDS)


def build_dim_coin(silver: DataFrame, keep_date: bool = False) -> DataFrame:
    """Every coin ever seen, with the attributes of its newest cleaned row."""
    latest = latest_per_key(
        coin_rows(silver), ["coin_id"], ["ingestion_date"],
        DIM_COIN_COLUMNS + ["ingestion_date"],
    )
    return latest if keep_date else latest.select(*DIM_COIN_COLUMNS)


def build_dim_date(silver: DataFrame) -> DataFrame:
    """Calendar attributes of every observed load date; days without quotes stay absent."""
    return silver.select("ingestion_date").distinct().select(*calendar_columns("ingestion_date"))


def build_fact(silver: DataFrame) -> DataFrame:
    """One fact row per cleaned row, keyed by coin and ``yyyyMMdd`` date."""
    keyed = silver.withColumn("date_id", date_key("ingestion_date"))
    return project_rename(keyed, FACT_FIELDS)


@dataclass
class Star:
    """The three gold tables."""

    fact: DataFrame
    dim_coin: DataFrame
    dim_date: DataFrame


def star_from_silver(silver: DataFrame) -> Star:
    """The star built in one pass from cleaned rows (not stored)."""
    return Star(build_fact(silver), build_dim_coin(silver), build_dim_date(silver))


def star_join(star: Star) -> DataFrame:
    """Every fact row with its coin and calendar attributes; orphans drop out.

    The date dimension has one row per calendar day, so it is broadcast; the coin dimension is
    left to adaptive execution, which broadcasts it when its measured size allows.
    """
    coins = star.dim_coin.select("coin_id", "name", "symbol", "market_cap_category")
    dates = star.dim_date.select("date_id", "year", "month", "week_of_year", "day_name", "is_weekend")
    return (
        star.fact.join(coins, "coin_id", "inner")
        .join(F.broadcast(dates), "date_id", "inner")
        .select(*FACT_COLUMNS, "name", "symbol", "market_cap_category", "year", "month",
                "week_of_year", "day_name", "is_weekend")
    )


def as_of_dim_coin(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """The coin dimension as it stood at the end of ``as_of``, with the date of each source row."""
    upto = silver.where(F.col("ingestion_date") <= F.lit(as_of))
    dim = build_dim_coin(upto, keep_date=True)
    return dim.withColumnRenamed("ingestion_date", "as_of_source_date")


def merge_dim_coin_rows(existing: DataFrame, new_silver: DataFrame) -> DataFrame:
    """Upserts the coin dimension: a coin's newest new row replaces its row unless that is newer; of equal dates the new row wins.

    ``existing`` carries ``ingestion_date`` (the date of the row it came from).  Both sides are
    reduced to one row per coin and the newer one wins, which equals a rebuild over all history.
    """
    columns = DIM_COIN_COLUMNS + ["ingestion_date"]
    incoming = build_dim_coin(new_silver, keep_date=True).withColumn("incoming", F.lit(True))
    both = existing.select(*columns, F.lit(False).alias("incoming")).unionByName(incoming)
    return latest_per_key(both, ["coin_id"], ["ingestion_date", "incoming"], columns)


def orphan_facts(fact: DataFrame, dim_coin: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose coin or date has no dimension row, one row per missing kind."""
    keys = fact.select("coin_id", "date_id")
    no_coin = keys.join(dim_coin.select("coin_id"), "coin_id", "left_anti").withColumn("missing", F.lit("coin"))
    no_date = keys.join(F.broadcast(dim_date.select("date_id")), "date_id", "left_anti").withColumn(
        "missing", F.lit("date")
    )
    return no_coin.select("coin_id", "date_id", "missing").unionByName(
        no_date.select("coin_id", "date_id", "missing")
    )


def star_summary(star: Star) -> DataFrame:
    """Per-date cross-check of the star over inner joins, newest first."""
    from stratum.functions.columns import exact_sum, scale_billions

    joined = star.fact.join(star.dim_coin.select("coin_id"), "coin_id", "inner").join(
        F.broadcast(star.dim_date.select("date_id", "year", "month_name")), "date_id", "inner"
    )
    return (
        joined.groupBy("ingestion_date", "year", "month_name")
        .agg(
            F.count_distinct("coin_id").alias("total_coins"),
            scale_billions(exact_sum("market_cap")).alias("market_cap_usd_bn"),
            F.round(F.avg("price_vs_ath_pct"), 2).alias("avg_vs_ath_pct"),
            F.round(F.avg("market_dominance_pct"), 4).alias("avg_dominance_pct"),
        )
        .orderBy(F.desc("ingestion_date"))
    )


@dataclass
class GoldLoad:
    """What one star load did."""

    dim_coin_rows: int
    dim_date_rows: int
    fact_rows_written: int
    fact_dates: list


def load_gold(spark: SparkSession, silver: DataFrame, root: str) -> GoldLoad:
    """Rebuilds both dimensions from the whole cleaned table and appends fact rows for pending dates.

    Runs even when the cleaned table gained nothing, so a load that stopped after the cleaned
    table catches up.
    """
    coin = overwrite_table(build_dim_coin(silver), f"{root}/dim_coin")
    date = overwrite_table(build_dim_date(silver), f"{root}/dim_date")
    written, pending = load_fact(spark, silver, f"{root}/fact_prices")
    return GoldLoad(coin.rows_written, date.rows_written, written, pending)


def load_fact(spark: SparkSession, silver: DataFrame, fact_path: str, dated: DataFrame | None = None) -> tuple[int, list]:
    """Appends fact rows for the cleaned dates the fact table lacks; returns rows written and those dates.

    ``dated`` has the same dates as ``silver``; give it where it is cheaper to read, as raw rows are than cleaned ones.
    """
    stored = read_table(spark, fact_path, schema=FACT_SCHEMA)
    done = set() if stored is None else set(batch_values(stored, "ingestion_date"))
    pending = sorted(set(batch_values(silver if dated is None else dated, "ingestion_date")) - done)
    if not pending:
        return 0, []
    rows = build_fact(silver.where(F.col("ingestion_date").isin(pending)))
    return append_evolving(rows, fact_path, ["ingestion_date"]).rows_written, pending


def read_star(spark: SparkSession, root: str) -> Star:
    """The stored star tables under ``root``."""
    return Star(
        read_table(spark, f"{root}/fact_prices", schema=FACT_SCHEMA),
        read_table(spark, f"{root}/dim_coin", schema=DIM_COIN_SCHEMA),
        read_table(spark, f"{root}/dim_date", schema=DIM_DATE_SCHEMA),
    )


# Entries: each takes a session and the folder of landed tables.


def landed_star(spark: SparkSession, data_dir: str) -> Star:
    """The star over the cleaned rows of every landed raw quote (not stored)."""
    return star_from_silver(cleaned_from_landed(spark, data_dir))


def build_dim_coin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the coin dimension (replacing table and schema) and reads it back."""
    path = new_run_dir(spark, "dim_coin")
    overwrite_table(build_dim_coin(cleaned_from_landed(spark, data_dir)), path)
    return read_table(spark, path, schema=DIM_COIN_SCHEMA)


def build_dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the calendar dimension and reads it back."""
    path = new_run_dir(spark, "dim_date")
    ensure_utc(spark)
    overwrite_table(build_dim_date(read_landed(spark, data_dir, "raw_quotes")), path)  # the cleaned table has the same dates
    return read_table(spark, path, schema=DIM_DATE_SCHEMA)


def load_fact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends fact rows for every pending date into a new fact table and reads it back."""
    path = f"{new_run_dir(spark, 'gold')}/fact_prices"
    load_fact(spark, cleaned_from_landed(spark, data_dir), path, read_landed(spark, data_dir, "raw_quotes"))
    return read_table(spark, path, schema=FACT_SCHEMA)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star catches up with an earlier run's cleaned table; returns the fact rows written."""
    ensure_utc(spark)
    root = new_run_dir(spark, "gold")
    silver = read_landed(spark, data_dir, "prior_prices")
    load = load_gold(spark, silver, root)
    fact = read_star(spark, root).fact
    fact = fact.where(F.col("ingestion_date").isin(load.fact_dates)) if load.fact_dates else fact.limit(0)
    return fact.select(
        "coin_id", "date_id", "ingestion_date", "current_price", "market_cap", "total_volume",
        "price_change_pct_7d", "price_change_pct_30d", "price_vs_ath_pct", "market_dominance_pct",
    )


def load_fact_prices_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star built from the earlier cleaned table, then caught up after an incremental cleaned load."""
    from stratum.plans.silver import seeded_silver, load_silver

    ensure_utc(spark)
    silver_path = seeded_silver(spark, data_dir)
    root = new_run_dir(spark, "gold")
    load_gold(spark, read_table(spark, silver_path, schema=SILVER_SCHEMA), root)
    load_silver(spark, read_landed(spark, data_dir, "raw_quotes"), silver_path)
    load = load_gold(spark, read_table(spark, silver_path, schema=SILVER_SCHEMA), root)
    fact = read_star(spark, root).fact
    fact = fact.where(F.col("ingestion_date").isin(load.fact_dates)) if load.fact_dates else fact.limit(0)
    return fact.select(
        "coin_id", "date_id", "ingestion_date", "current_price", "market_cap", "total_volume",
        "price_vs_ath_pct", "market_dominance_pct",
    )


def merge_dim_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the earlier run's coin dimension with the rows of an incremental cleaned load."""
    from stratum.plans.silver import clean_quotes

    ensure_utc(spark)
    prior = read_landed(spark, data_dir, "prior_prices")
    raw = read_landed(spark, data_dir, "raw_quotes")
    path = new_run_dir(spark, "dim_coin")
    overwrite_table(build_dim_coin(prior, keep_date=True), path)
    loaded = batch_values(prior, "ingestion_date")
    new_rows = clean_quotes(raw.where(~F.col("ingestion_date").isin(loaded)))
    merged = merge_dim_coin_rows(read_table(spark, path), new_rows).checkpoint()  # the table cannot be read while it is replaced
    overwrite_table(merged, path)
    return read_table(spark, path, DIM_COIN_COLUMNS).select(*DIM_COIN_COLUMNS)


def referential_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan fact rows when the coin dimension is stale (built from rows before 2024-12-13)."""
    ensure_utc(spark)
    prior = read_landed(spark, data_dir, "prior_prices")
    fact = build_fact(prior)
    dim_date = build_dim_date(prior)
    dim_coin = build_dim_coin(prior.where(F.col("ingestion_date") < F.lit(dt.date(2024, 12, 13))))
    return orphan_facts(fact, dim_coin, dim_date)


def gold_star_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date cross-check of the star built from the landed raw quotes."""
    return star_summary(landed_star(spark, data_dir))


def star_join_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with its coin and calendar attributes."""
    return star_join(landed_star(spark, data_dir))


def as_of_coin_state(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Coin attributes as the dimension showed them at the end of 2025-01-01."""
    return as_of_dim_coin(cleaned_from_landed(spark, data_dir), as_of)
