"""Price alerts from streamed quotes, right whatever the order in which the quotes arrive.

A quote is compared with the coin's latest earlier one, which lies on the same day or the day before.  So a late quote can
change alerts on its own day and the next, and only those days are computed anew: alerts appear, change or go.  The prices
seen so far are a table by day, not state that a watermark would have to give up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.incremental import batch_values
from stratum.session import ensure_utc, new_run_dir, stored
from stratum.sources.tables import empty_partitions, landed_files, overwrite_partitions, read_table
from stratum.streaming.partitions import upsert_partitions
from stratum.streaming.quotes import quote_stream, run_available

PRICES = (
    T.StructType().add("id", "string").add("ingestion_ts", "timestamp").add("price", "double").add("quote_date", "date")
)
ALERTS = (
    T.StructType().add("id", "string").add("ingestion_ts", "timestamp").add("price", "double").add("previous_ts", "timestamp")
    .add("previous_price", "double").add("change_pct", "double").add("quote_date", "date")
)
ONE_DAY = dt.timedelta(days=1)


def lowest_prices(quotes: DataFrame) -> DataFrame:
    """One price per coin and instant, the lowest; only finite prices above 0 count."""
    return quotes.where("price > 0 AND price < double('Infinity')").groupBy("id", "ingestion_ts").agg(
        F.min("price").alias("price")
    ).withColumn("quote_date", F.to_date("ingestion_ts"))


def price_alerts(prices: DataFrame, percent: float = 5.0) -> DataFrame:
    """Prices at least ``percent`` above or below the same coin's latest earlier one of the last 24 hours.

    Every price also goes to the next day's group, where it can only be the earlier one.  So a coin that is polled all the
    time is no larger group than two of its days.
    """
    dealt = prices.select("*", F.explode(F.array("quote_date", F.date_add("quote_date", 1))).alias("day"))
    earlier = Window.partitionBy("id", "day").orderBy("ingestion_ts")
    compared = dealt.select(
        "id", "ingestion_ts", "price", F.lag("ingestion_ts").over(earlier).alias("previous_ts"),
        F.lag("price").over(earlier).alias("previous_price"), "quote_date", "day",
    ).where("day = quote_date AND previous_ts >= ingestion_ts - INTERVAL 24 HOURS")
    change = (F.col("price") / F.col("previous_price") - 1) * 100
    return compared.withColumn("change_pct", change).where(F.abs("change_pct") >= percent).select(
        "id", "ingestion_ts", "price", "previous_ts", "previous_price", "change_pct", "quote_date"
    )


def alert_batch_writer(prices_path: str, alerts_path: str, staged: str, percent: float = 5.0):
    """Adds a micro-batch to the stored prices, then replaces the alerts of the days it can change."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = lowest_prices(batch.withColumnRenamed("current_price", "price"))
        days = batch_values(fresh, "quote_date")
        if not days:
            return
        upsert_partitions(spark, fresh, batch_id, prices_path, staged, "quote_date", days,
                          PRICES.names, lowest_prices, PRICES)
        changed = sorted({*days, *(day + ONE_DAY for day in days)})
        read = sorted({*changed, *(day - ONE_DAY for day in days)})
        prices = read_table(spark, prices_path, schema=PRICES).where(F.col("quote_date").isin(read))
        alerts = stored(price_alerts(prices, percent).where(F.col("quote_date").isin(changed)), "alerts")
        overwrite_partitions(alerts, alerts_path, ["quote_date"], observe=False)
        found = set(batch_values(alerts, "quote_date"))
        empty_partitions(spark, alerts_path, "quote_date", [day for day in changed if day not in found])

    return write


def stream_alerts(spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet",
                  files_per_batch: int | None = 1) -> DataFrame:
    """Streams raw files into alerts at ``root``/price_alerts and returns those that stand after the last file."""
    checkpoint = f"{root}/_checkpoints/price_alerts"
    writer = alert_batch_writer(f"{root}/prices_by_day", f"{root}/price_alerts", f"{checkpoint}/staged")
    run_available(quote_stream(spark, folder, file_glob, files_per_batch), writer, checkpoint)
    alerts = read_table(spark, f"{root}/price_alerts", schema=ALERTS)
    return (spark.createDataFrame([], ALERTS) if alerts is None else alerts).drop("quote_date")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on moves of 5 percent within 24 hours, from streamed raw quotes."""
    ensure_utc(spark)
    folder, files = landed_files(spark, data_dir, "raw_quotes")
    return stream_alerts(spark, folder, new_run_dir(spark, "stream-alerts"), files, files_per_batch=None)
