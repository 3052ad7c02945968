"""Column functions on the edge cases: tier bounds, ISO instants, calendar keys, zero divisors."""

from __future__ import annotations

import datetime as dt

import pytest

from stratum.functions.columns import (
    calendar_columns,
    classify_tier,
    liquidity_ratio,
    normalize_symbol,
    parse_iso_utc,
    price_vs_peak,
    scale_billions,
    share_pct,
)


def test_tier_bounds_are_inclusive(spark):
    caps = [10**10, 10**10 - 1, 10**9, 10**9 - 1, 10**8, 10**8 - 1, 0, -5, None]
    df = spark.createDataFrame([(c,) for c in caps], "cap bigint")
    got = [r[0] for r in df.select(classify_tier("cap")).collect()]
    assert got == ["Large Cap", "Mid Cap", "Mid Cap", "Small Cap", "Small Cap", "Micro Cap",
                   "Micro Cap", "Micro Cap", "Micro Cap"]


def test_iso_instants_parse_and_junk_is_null(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    texts = ["2024-01-01T23:30:00.123Z", "2024-01-01T23:30:00Z", "n/a", "", None, "2024-01-01 23:30:00",
             "2024-13-01T00:00:00.000Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_utc("t")).collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 23, 30, 0, 123000)
    assert got[1] == dt.datetime(2024, 1, 1, 23, 30, 0)
    assert got[2:] == [None, None, None, None, None]


def test_calendar_week_stays_with_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 12, 30),), (dt.date(2024, 1, 7),)], "d date")
    rows = df.select(*calendar_columns("d")).collect()
    assert (rows[0]["year"], rows[0]["week_of_year"], rows[0]["date_id"]) == (2021, 53, 20210101)
    assert (rows[1]["year"], rows[1]["week_of_year"], rows[1]["quarter"]) == (2024, 1, 4)
    assert (rows[2]["day_of_week"], rows[2]["day_name"], rows[2]["is_weekend"], rows[2]["month_name"]) == (
        1, "Sunday", True, "January")


def test_ratios_guard_zero_and_null_divisors(spark):
    df = spark.createDataFrame(
        [(120.0, 100.0, 5, 0), (1.0, 0.0, None, 10), (None, 3.0, 5, None), (50.0, 100.0, 3, 4)],
        "price double, ath double, vol bigint, cap bigint",
    )
    rows = df.select(
        price_vs_peak("price", "ath").alias("p"), liquidity_ratio("vol", "cap").alias("l"),
        share_pct("vol", "cap").alias("s"),
    ).collect()
    assert rows[0]["p"] == 120.0 and rows[0]["l"] is None and rows[0]["s"] is None
    assert rows[1]["p"] is None and rows[1]["l"] is None
    assert rows[2]["p"] is None
    assert rows[3]["p"] == 50.0 and rows[3]["l"] == 0.75 and rows[3]["s"] == 75.0


def test_symbols_upper_cased_but_not_trimmed_and_billions_round_half_up(spark):
    df = spark.createDataFrame([(" btc ", 1_005_000_000), ("Eth", None)], "s string, cap bigint")
    rows = df.select(normalize_symbol("s").alias("s"), scale_billions("cap").alias("b")).collect()
    assert rows[0]["s"] == " BTC " and rows[1]["s"] == "ETH"
    assert rows[0]["b"] == pytest.approx(1.01) and rows[1]["b"] is None


def test_long_sums_do_not_overflow(spark):
    from stratum.functions.columns import exact_sum

    df = spark.createDataFrame([(9_000_000_000_000_000_000,), (9_000_000_000_000_000_000,)], "v bigint")
    assert int(df.agg(exact_sum("v")).first()[0]) == 18_000_000_000_000_000_000
