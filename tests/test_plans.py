"""Plan shape: no Python UDFs on the main paths, filters reach the scan, no window over a whole date."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from stratum.plans.measures import slice_measures
from stratum.plans.silver import clean_quotes
from stratum.plans.star import star_from_silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_jvm_only_and_has_no_date_window(spark, sf0001):
    plan = _plan(clean_quotes(spark.read.parquet(f"{sf0001}/raw_quotes.parquet")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Deduplication keeps one row per key with a partial limit before the shuffle, and no window
    # is partitioned by the load date alone (that would put a whole day in one task).
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert not re.search(r"windowspecdefinition\(ingestion_date#\d+, ingestion_ts", plan)
    assert "BroadcastHashJoin" in plan


def test_date_filter_is_pushed_to_the_scan(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_quotes.parquet")
    df = raw.where(F.col("ingestion_date") == F.lit(dt.date(2025, 1, 15))).select("id", "market_cap")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(ingestion_date), EqualTo(ingestion_date" in plan
    assert "ReadSchema: struct<id:string,market_cap:bigint,ingestion_date:date>" in plan


def test_measures_aggregate_the_fact_before_the_coin_join(spark, sf0001):
    star = star_from_silver(clean_quotes(spark.read.parquet(f"{sf0001}/raw_quotes.parquet")))
    plan = _plan(slice_measures(star, ["market_cap_category"], None, ["total_market_cap"]))
    join_at = plan.find("Join")
    assert join_at > 0
    # The coin join sits above a partial aggregation of the fact by coin.
    assert "partial_sum" in plan[join_at:]


def test_unused_dominance_costs_nothing(spark, sf0001):
    plan = _plan(clean_quotes(spark.read.parquet(f"{sf0001}/raw_quotes.parquet")).select("id", "market_cap"))
    assert plan.count("FileScan") == 1 and "BroadcastHashJoin" not in plan


def test_lookup_key_equals_the_computed_date_key(spark, sf0001):
    from stratum.operators.relational import lookup_key
    from stratum.plans.star import build_dim_date, build_fact

    silver = clean_quotes(spark.read.parquet(f"{sf0001}/raw_quotes.parquet"))
    fact = build_fact(silver)
    looked_up = lookup_key(fact.drop("date_id"), build_dim_date(silver), "ingestion_date", "date_id")
    assert looked_up.select("coin_id", "ingestion_date", "date_id").exceptAll(
        fact.select("coin_id", "ingestion_date", "date_id")).count() == 0
