"""Streaming raw load from payload files as they land.

Rules: validity and typing as in the batch load; within a micro-batch payloads are taken in
``landed_at`` order (ties by ``payload_id``).  A batch (feed and UTC day) is bound to the fetch run
of the first valid page of it that lands; later pages of that run load when they land, each page
once; pages of any other run are skipped, even an earlier-fetched run that lands later.

State lives in two small registry tables (batch to run, loaded pages) and every write of micro-batch
``k`` goes to partitions tagged ``load_batch=k`` with dynamic overwrite, so a replayed micro-batch
rewrites exactly what it wrote before and reads only the state of earlier micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.market_schema import RAW_COLUMNS
from stratum.sources import payloads as pl
from stratum.sources.tables import landed_files, overwrite_partitions, read_table
from stratum.streaming.files import file_stream

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def payload_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = 1):
    """Payload files under ``folder`` as a stream; ``files_per_batch=None`` takes all that are there at once."""
    return file_stream(spark, folder, PAYLOAD_SCHEMA, file_glob, files_per_batch)


def _state(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    table = read_table(spark, path)
    return None if table is None else table.where(F.col("load_batch") < batch_id)


def payload_batch_writer(root: str):
    """A ``foreachBatch`` function loading one micro-batch of landed payloads."""
    runs_path, pages_path = f"{root}/batch_runs", f"{root}/loaded_pages"
    raw_path, reject_path = f"{root}/raw_quotes", f"{root}/rejected_payloads"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            checks = pl.payload_checks(batch, any_kind=True).join(batch.select("payload_id", "landed_at"), "payload_id")
            rejects = checks.where(F.col("reason").isNotNull()).withColumn("load_batch", F.lit(batch_id))
            overwrite_partitions(rejects, reject_path, ["load_batch"], observe=False)

            valid = checks.where(F.col("reason").isNull()).withColumn("batch_date", pl.batch_date())
            first = Window.partitionBy("source", "batch_date").orderBy("landed_at", "payload_id")
            arrivals = valid.withColumn("_run", F.first("fetched_at").over(first))
            known = _state(spark, runs_path, batch_id)
            if known is not None:
                arrivals = arrivals.join(
                    F.broadcast(known.select("source", "batch_date", F.col("run").alias("_known"))),
                    ["source", "batch_date"], "left",
                ).withColumn("_run", F.coalesce("_known", "_run"))
            taken = arrivals.where(F.col("fetched_at") == F.col("_run"))
            one_copy = Window.partitionBy("source", "fetched_at", "page").orderBy("landed_at", "payload_id")
            taken = taken.withColumn("_copy", F.row_number().over(one_copy)).where("_copy = 1")
            done = _state(spark, pages_path, batch_id)
            if done is not None:
                taken = taken.join(done.select("source", "fetched_at", "page"), ["source", "fetched_at", "page"],
                                   "left_anti")
            taken = taken.checkpoint(eager=True)

            new_runs = arrivals.select("source", "batch_date", F.col("_run").alias("run")).distinct()
            if known is not None:
                new_runs = new_runs.join(known.select("source", "batch_date"), ["source", "batch_date"], "left_anti")
            tag = F.lit(batch_id)
            overwrite_partitions(new_runs.withColumn("load_batch", tag), runs_path, ["load_batch"], observe=False)
            overwrite_partitions(
                taken.select("source", "fetched_at", "page", "payload_id").withColumn("load_batch", tag),
                pages_path, ["load_batch"], observe=False,
            )
            rows = pl.raw_rows_of(batch, taken.select("payload_id", "source", "batch_date"))
            overwrite_partitions(rows.withColumn("load_batch", F.lit(batch_id)), raw_path,
                                 ["load_batch", "ingestion_date"], observe=False)
        finally:
            batch.unpersist()

    return write


def stream_payloads(spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet",
                    files_per_batch: int | None = 1) -> DataFrame:
    """Loads every payload file available now and returns the raw rows written so far."""
    query = (
        payload_stream(spark, folder, file_glob, files_per_batch)
        .writeStream.foreachBatch(payload_batch_writer(root))
        .option("checkpointLocation", f"{root}/_checkpoints/payloads")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    raw = read_table(spark, f"{root}/raw_quotes")
    if raw is None:
        from stratum.market_schema import RAW_SCHEMA

        return spark.createDataFrame([], RAW_SCHEMA)
    return raw.select(*RAW_COLUMNS)


def stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows from streaming the landed payload table.

    Its files are one micro-batch, because payloads count in the order of ``landed_at``, whatever file they are in.
    """
    from stratum.session import ensure_utc, new_run_dir

    ensure_utc(spark)
    folder, files = landed_files(spark, data_dir, "market_payloads")
    return stream_payloads(spark, folder, new_run_dir(spark, "stream-payloads"), files, files_per_batch=None)
