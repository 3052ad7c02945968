"""Landed tables that are folders of several files stream like those that are one file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratum.plans.silver import clean_quotes
from stratum.streaming.alerts import stream_price_alerts
from stratum.streaming.payloads import stream_ingest_payloads
from stratum.streaming.quotes import stream_daily_market_cap, stream_hourly_bars_job, stream_refresh_silver
from tests.frames import compare
from tests.rows import quote, raw_frame


@pytest.fixture()
def quotes(spark, scratch):
    """Quotes of two coins on three days, every day in every file; returns the table that lies in ``scratch``."""
    rows = [quote(f"2025-01-0{day}", hour, coin, coin, 10.0 * day + hour, 100, 1000 * day + hour, 5)
            for day in (1, 2, 3) for hour in (3, 4, 9) for coin in ("a", "b")]
    raw_frame(spark, rows).repartition(3, F.hour("ingestion_ts"), "id").write.parquet(f"{scratch}/raw_quotes.parquet")
    return spark.read.parquet(f"{scratch}/raw_quotes.parquet")


def test_cleaned_table_from_a_folder_of_quotes(spark, quotes, scratch):
    got = stream_refresh_silver(spark, scratch)
    assert got.count() == 6
    assert not compare(got.toPandas(), clean_quotes(quotes).select(*got.columns).toPandas())


def test_daily_totals_from_a_folder_of_quotes(spark, quotes, scratch):
    got = {r["ingestion_date"].day: (r["coins"], int(r["total_market_cap"])) for r in stream_daily_market_cap(spark, scratch).collect()}
    assert got == {day: (2, 2 * (1000 * day + 9)) for day in (1, 2, 3)}


def test_hourly_bars_from_a_folder_of_quotes(spark, quotes, scratch):
    got = {(r["id"], r["hour_start"].day, r["close"], r["quotes"]) for r in stream_hourly_bars_job(spark, scratch).collect()}
    assert got == {(coin, day, 10.0 * day + hour, 1) for coin in ("a", "b") for day in (1, 2, 3) for hour in (3, 4, 9)}


def test_alerts_from_a_folder_of_quotes(spark, quotes, scratch):
    got = {(r["id"], r["price"], r["previous_price"]) for r in stream_price_alerts(spark, scratch).collect()}
    assert ("a", 23.0, 19.0) in got and ("b", 39.0, 34.0) in got


def test_payloads_from_a_folder(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/market_payloads.parquet").repartition(3).write.parquet(f"{scratch}/market_payloads.parquet")
    got, wanted = stream_ingest_payloads(spark, scratch), stream_ingest_payloads(spark, sf0001)
    assert got.count() == wanted.count() > 0 and got.exceptAll(wanted).isEmpty()
