"""Parquet files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str, files_per_batch: int | None) -> DataFrame:
    """Files under ``folder`` whose names match, ``files_per_batch`` in each micro-batch; None takes all that are there at once."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
