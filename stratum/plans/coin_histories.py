"""Prices kept by coin, for jobs that follow every coin through its whole history.

The fact table is partitioned by date, so each such job would first shuffle all of it by coin.  The tables here are written in
buckets of ``coin_id`` instead: ``coin_prices`` with the fact's rows and ``coins`` with the coin dimension.  Joins and windows by coin
then read each bucket where it lies.  A load adds only new dates, one file for each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.incremental import batch_values
from stratum.plans.silver import cleaned_from_landed
from stratum.plans.star import build_dim_coin, build_fact
from stratum.session import new_run_dir, stored
from stratum.sources.tables import scan_table


def write_bucketed(df: DataFrame, name: str, column: str, buckets: int, mode: str) -> None:
    """Writes to a catalog table in ``buckets`` of ``column``; each task writes one bucket, so that a write adds few files."""
    df.repartition(buckets, column).write.mode(mode).bucketBy(buckets, column).sortBy(column).saveAsTable(name)


def load_coin_histories(silver: DataFrame, database: str, buckets: int = 8) -> list:
    """Adds the cleaned dates that ``coin_prices`` lacks and replaces ``coins``; returns the added dates.

    ``buckets`` must stay the same for all loads of a database.  Choose it so that a bucket's whole history fits one task.
    """
    table = scan_table(silver.sparkSession, f"{database}.coin_prices")
    done = set() if table is None else set(batch_values(table, "ingestion_date"))
    pending = [date for date in batch_values(silver, "ingestion_date") if date not in done]
    if pending or table is None:
        rows = build_fact(silver.where(F.col("ingestion_date").isin(pending)))
        write_bucketed(rows, f"{database}.coin_prices", "coin_id", buckets, "append")
    write_bucketed(build_dim_coin(silver), f"{database}.coins", "coin_id", buckets, "overwrite")
    return pending


def average_crossings(prices: DataFrame, coins: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Days on which a coin's ``short``-day average price crosses its ``long``-day average, with the coin's name and tier.

    ``gap_pct`` is how far the short average lies above the long one, in percent with 4 decimals; ``direction`` is "up" where it is
    above 0 and was not on the coin's day before, and "down" the other way round.  Days count from the coin's ``long``-th calendar day
    on; days without a price in either window, or with a long average of 0, are passed over.
    """
    by_coin = Window.partitionBy("coin_id").orderBy(F.unix_date("ingestion_date"))
    average = lambda days: F.avg("current_price").over(by_coin.rangeBetween(1 - days, 0))
    gaps = prices.select(
        "coin_id", "ingestion_date", "current_price", average(short).alias("short"), average(long).alias("long"),
        F.min("ingestion_date").over(by_coin.rangeBetween(Window.unboundedPreceding, 0)).alias("first"),
    ).where(F.datediff("ingestion_date", "first") >= long - 1).where("short IS NOT NULL AND long <> 0").select(
        "coin_id", "ingestion_date", "current_price", F.round(100 * (F.col("short") / F.col("long") - 1), 4).alias("gap_pct")
    )
    above = F.col("gap_pct") > 0
    turns = gaps.withColumn("before", F.lag(above).over(by_coin)).where(above != F.col("before"))
    return turns.join(coins.select("coin_id", "name", "market_cap_category"), "coin_id").select(
        "coin_id", "name", "market_cap_category", "ingestion_date", F.when(above, "up").otherwise("down").alias("direction"),
        "gap_pct", "current_price",
    )


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend changes of every coin, read from tables that are kept by coin."""
    silver = stored(cleaned_from_landed(spark, data_dir), "cleaned")
    path = new_run_dir(spark, "by-coin")
    database = f"coins_{path.rsplit('-', 1)[1]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{path}'")
    load_coin_histories(silver, database)
    return average_crossings(spark.table(f"{database}.coin_prices"), spark.table(f"{database}.coins"))
