"""Tables kept by coin: loads add only new dates, and work by coin moves no rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.plans.coin_histories import average_crossings, load_coin_histories
from stratum.plans.star import build_fact
from tests.frames import compare


@pytest.fixture()
def silver(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/prior_prices.parquet")


def test_loads_add_new_dates_and_no_row_is_shuffled(spark, silver, scratch):
    spark.sql(f"CREATE DATABASE by_coin LOCATION '{scratch}/by_coin'")
    dates = sorted(row[0] for row in silver.select("ingestion_date").distinct().collect())
    early = silver.where(F.col("ingestion_date") < dates[len(dates) // 2])
    assert load_coin_histories(early, "by_coin", 4) == dates[: len(dates) // 2]
    assert load_coin_histories(silver, "by_coin", 4) == dates[len(dates) // 2 :]
    assert load_coin_histories(silver, "by_coin", 4) == []
    prices, coins = spark.table("by_coin.coin_prices"), spark.table("by_coin.coins")
    assert not compare(prices.toPandas(), build_fact(silver).toPandas())

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = average_crossings(prices, coins)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Window" in plan and "Exchange" not in plan


def test_crossings_of_a_price_that_turns(spark):
    first = dt.date(2025, 1, 1)
    falls_then_rises = [100.0 - day for day in range(40)] + [60.0 + 3 * day for day in range(20)]
    rows = [("a", first + dt.timedelta(day), price) for day, price in enumerate(falls_then_rises)]
    rows += [("flat", first + dt.timedelta(day), 0.1) for day in range(60)]
    rows += [("none", first + dt.timedelta(day), None) for day in range(60)] + [("zero", first + dt.timedelta(day), 0.0) for day in range(60)]
    prices = spark.createDataFrame(rows, "coin_id string, ingestion_date date, current_price double")
    coins = prices.select("coin_id", F.upper("coin_id").alias("name"), F.lit("Micro Cap").alias("market_cap_category")).distinct()

    mean = lambda day, days: sum(falls_then_rises[day - days + 1 : day + 1]) / days
    turn = next(day for day in range(30, 60) if mean(day, 7) > mean(day, 30))
    (found,) = average_crossings(prices, coins).collect()
    assert (found["coin_id"], found["name"], found["direction"]) == ("a", "A", "up")
    assert found["ingestion_date"] == first + dt.timedelta(turn)
    assert found["gap_pct"] == pytest.approx(100 * (mean(turn, 7) / mean(turn, 30) - 1), abs=1e-4)
    assert average_crossings(prices.limit(0), coins).isEmpty()
