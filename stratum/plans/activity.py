"""How many distinct coins were quoted in any period, from small summaries that are stored once per load date.

A summary is a HyperLogLog sketch of the date's coin ids.  It has at most 16 KB however many coins there are, and the union
of several sketches estimates the distinct ids of all their dates, with a standard error of about 0.8 percent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.incremental import batch_values
from stratum.plans.silver import PARTITION, landed_raw
from stratum.session import new_run_dir
from stratum.sources.tables import append_evolving, read_table

#: Sketches have 2 to this power registers.
PRECISION = 14
SUMMARIES = T.StructType().add("coins", "binary").add("ingestion_date", "date")


def summarise_new_dates(spark: SparkSession, raw: DataFrame, path: str) -> list:
    """Stores a summary for each load date that has none yet, and returns those dates.  Only their rows are read."""
    done = read_table(spark, path, schema=SUMMARIES)
    known = set() if done is None else set(batch_values(done, "ingestion_date"))
    pending = [date for date in batch_values(raw, "ingestion_date") if date not in known]
    if pending:
        summaries = raw.where(F.col("ingestion_date").isin(pending)).groupBy("ingestion_date").agg(
            F.hll_sketch_agg("id", PRECISION).alias("coins")
        )
        append_evolving(summaries, path, PARTITION)
    return pending


def coins_in_last_days(summaries: DataFrame, periods: Sequence[int]) -> DataFrame:
    """(ingestion_date, coins_<n>d ...): distinct coins in the ``n`` calendar days that end with each summarised date."""
    # Each summary goes to the dates whose periods it belongs to, and those dates merge what they get.
    reached = summaries.select("coins", F.posexplode(F.expr(
        f"sequence(ingestion_date, date_add(ingestion_date, {max(periods) - 1}))"
    )).alias("age", "until"))
    merged = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("coins")))).alias(f"coins_{days}d") for days in periods
    ]
    dates = F.broadcast(summaries.select(F.col("ingestion_date").alias("until")))  # one row per day
    return reached.join(dates, "until", "left_semi").groupBy(F.col("until").alias("ingestion_date")).agg(*merged)


def trailing_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct coins of the last 7, 30 and 90 days of every load date."""
    path = new_run_dir(spark, "coins-by-date")
    summarise_new_dates(spark, landed_raw(spark, data_dir), path)
    return coins_in_last_days(read_table(spark, path, schema=SUMMARIES), [7, 30, 90])
