"""Streaming loads over raw quotes arriving as Parquet files, late rows included.

* ``stream_silver``     keeps the cleaned table equal to a batch rebuild over every row seen so far:
                        each micro-batch upserts (id, date) winners and recomputes the dominance of
                        every date it touches.
* ``stream_daily_cap``  per-date coin count and exact total cap of the cleaned rows, rewritten for
                        the dates each micro-batch touches.
* ``stream_hourly_bars`` hourly open/high/low/close per coin: each micro-batch adds its quotes to a table
                        of distinct quotes by day and computes the bars of the days it touches anew, so
                        no row is dropped as late and nothing is kept in a state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.columns import exact_sum
from stratum.market_schema import RAW_COLUMNS, RAW_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from stratum.operators.dedup import latest_per_key
from stratum.operators.incremental import batch_values
from stratum.plans.silver import KEY, enrich, surviving_quotes
from stratum.sources.tables import landed_files, overwrite_partitions, read_table
from stratum.streaming.files import file_stream
from stratum.streaming.partitions import on_dates, upsert_partitions

#: Raw quotes with the day of their bars.
QUOTES_BY_DAY = T.StructType([*RAW_SCHEMA.fields, T.StructField("bar_date", T.DateType())])


def quote_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                 files_per_batch: int | None = 1) -> DataFrame:
    """Raw quote files under ``folder`` as a stream, a few files per micro-batch, in file order.

    Each micro-batch rewrites the days it touches.  Where every file holds quotes of most days, as the files of a table that is
    not kept by day do, ``files_per_batch=None`` takes all files that are there at once, and writes each day once.
    """
    return file_stream(spark, folder, RAW_SCHEMA, file_glob, files_per_batch)


def _merge_winners(combined: DataFrame) -> DataFrame:
    # Stored cleaned rows carry every raw column already parsed; re-cleaning them is a no-op.
    winners = latest_per_key(combined.select(*RAW_COLUMNS), KEY, ["ingestion_ts", "last_updated"], RAW_COLUMNS)
    return enrich(winners)


def silver_batch_writer(silver_path: str, staged: str):
    """A ``foreachBatch`` function that upserts a micro-batch of raw rows into the cleaned table.

    ``staged`` is a folder in the stream's checkpoint for rows on their way to the table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            fresh = enrich(surviving_quotes(batch)).select(*SILVER_COLUMNS)
            upsert_partitions(spark, fresh, batch_id, silver_path, staged, "ingestion_date",
                              batch_values(batch, "ingestion_date"), SILVER_COLUMNS, _merge_winners, SILVER_SCHEMA)
        finally:
            batch.unpersist()

    return write


def daily_cap_batch_writer(silver_path: str, totals_path: str, staged: str):
    """Upserts the cleaned table, then rewrites the per-date totals of the dates touched."""
    upsert = silver_batch_writer(silver_path, staged)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = [r[0] for r in batch.select("ingestion_date").distinct().collect()]
        upsert(batch, batch_id)
        if not dates:
            return
        silver = read_table(spark, silver_path, schema=SILVER_SCHEMA).where(F.col("ingestion_date").isin(dates))
        totals = silver.groupBy("ingestion_date").agg(
            F.count(F.lit(1)).alias("coins"), exact_sum("market_cap").alias("total_market_cap")
        )
        overwrite_partitions(totals.checkpoint(eager=True), totals_path, ["ingestion_date"], observe=False)

    return write


def run_available(stream: DataFrame, writer, checkpoint: str) -> None:
    """Processes everything available now through ``writer`` and stops; progress is in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_silver(spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet",
                  files_per_batch: int | None = 1) -> DataFrame:
    """Streams raw files into the cleaned table at ``root``/silver and returns the stored table."""
    silver_path, checkpoint = f"{root}/silver", f"{root}/_checkpoints/silver"
    run_available(quote_stream(spark, folder, file_glob, files_per_batch),
                  silver_batch_writer(silver_path, f"{checkpoint}/staged"), checkpoint)
    return read_table(spark, silver_path, schema=SILVER_SCHEMA).select(*SILVER_COLUMNS)


def stream_daily_cap(spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet",
                     files_per_batch: int | None = 1) -> DataFrame:
    """Streams raw files into per-date totals at ``root``/daily_cap and returns them."""
    checkpoint = f"{root}/_checkpoints/daily_cap"
    writer = daily_cap_batch_writer(f"{root}/silver", f"{root}/daily_cap", f"{checkpoint}/staged")
    run_available(quote_stream(spark, folder, file_glob, files_per_batch), writer, checkpoint)
    return read_table(spark, f"{root}/daily_cap").select("ingestion_date", "coins", "total_market_cap")


def hourly_bars(quotes: DataFrame) -> DataFrame:
    """Bars per coin and hour of distinct quotes that have a price."""
    order = F.struct("ingestion_ts", "current_price")
    return quotes.groupBy("id", F.date_trunc("hour", "ingestion_ts").alias("hour_start")).agg(
        F.min_by("current_price", order).alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max_by("current_price", order).alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    )


def bars_batch_writer(quotes_path: str, bars_path: str, staged: str):
    """Adds a micro-batch to the distinct quotes, then rewrites the bars of the days it touches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        priced = batch.where("current_price IS NOT NULL").withColumn("bar_date", F.to_date("ingestion_ts"))
        days = batch_values(priced, "bar_date")
        upsert_partitions(spark, priced, batch_id, quotes_path, staged, "bar_date", days, [*RAW_COLUMNS, "bar_date"],
                          lambda rows: rows.distinct(), QUOTES_BY_DAY)
        if days:
            touched = read_table(spark, quotes_path, schema=QUOTES_BY_DAY).where(on_dates("bar_date", days))
            bars = hourly_bars(touched).withColumn("bar_date", F.to_date("hour_start"))
            overwrite_partitions(bars, bars_path, ["bar_date"], observe=False)

    return write


def stream_hourly_bars(spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet",
                       files_per_batch: int | None = 1) -> DataFrame:
    """Streams raw files into hourly bars at ``root``/hourly_bars and returns them."""
    checkpoint = f"{root}/_checkpoints/hourly_bars"
    writer = bars_batch_writer(f"{root}/quotes_by_day", f"{root}/hourly_bars", f"{checkpoint}/staged")
    run_available(quote_stream(spark, folder, file_glob, files_per_batch), writer, checkpoint)
    stored = read_table(spark, f"{root}/hourly_bars")
    return stored.select("id", "hour_start", "open", "high", "low", "close", "quotes")


# Entries: each takes a session and the folder of landed tables, and streams the files of its raw quote table.


def stream_refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table kept current from streamed raw quotes."""
    from stratum.session import ensure_utc, new_run_dir

    ensure_utc(spark)
    folder, files = landed_files(spark, data_dir, "raw_quotes")
    out = stream_silver(spark, folder, new_run_dir(spark, "stream-silver"), files, files_per_batch=None)
    return out.select(
        "id", "ingestion_date", "ingestion_ts", "current_price", "market_cap", "price_vs_ath_pct",
        "volume_to_market_cap_ratio", "market_dominance_pct", "market_cap_category",
    )


def stream_daily_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date coin count and total cap from streamed raw quotes."""
    from stratum.session import ensure_utc, new_run_dir

    ensure_utc(spark)
    folder, files = landed_files(spark, data_dir, "raw_quotes")
    return stream_daily_cap(spark, folder, new_run_dir(spark, "stream-cap"), files, files_per_batch=None)


def stream_hourly_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price bars from streamed raw polls."""
    from stratum.session import ensure_utc, new_run_dir

    ensure_utc(spark)
    folder, files = landed_files(spark, data_dir, "raw_quotes")
    return stream_hourly_bars(spark, folder, new_run_dir(spark, "stream-bars"), files, files_per_batch=None)
