"""A seven-row example with every figure worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from stratum.plans.measures import slice_measures
from stratum.plans.reports import cap_by_tier, top_coin, total_cap
from stratum.plans.silver import clean_quotes
from stratum.plans.star import star_from_silver
from tests.rows import quote, raw_frame

D5, D7 = "2024-01-05", "2024-01-07"


@pytest.fixture(scope="module")
def example(spark):
    rows = [
        quote(D5, 6, "a", "Alpha", 50, 100, 30_000_000_000, 3_000_000_000, 4.0),
        quote(D5, 6, "b", "Beta", 2, 8, 10_000_000_000, 500_000_000, None),
        quote(D5, 6, "c", "Gamma", 1, 0, None, 1000, -2.0),
        quote(D7, 6, "a", "Alpha", 1, 100, 5, 5, 99.0),
        quote(D7, 7, "a", "Alpha", 60, 100, 39_000_000_000, 3_900_000_000, 6.0),
        quote(D7, 6, "b", "Beta", 1, 8, 1_000_000_000, 0, -3.0),
        quote(D7, 6, "d", "Omega", 3, 4, 0, 10, 1.0),
    ]
    silver = clean_quotes(raw_frame(spark, rows)).cache()
    return silver, star_from_silver(silver)


def test_cleaned_rows(example):
    silver, _ = example
    got = {
        (r["ingestion_date"].isoformat(), r["id"]): (
            r["price_vs_ath_pct"], r["volume_to_market_cap_ratio"], r["market_dominance_pct"], r["market_cap_category"]
        )
        for r in silver.collect()
    }
    assert got == {
        (D5, "a"): (50.0, 0.1, 75.0, "Large Cap"),
        (D5, "b"): (25.0, 0.05, 25.0, "Large Cap"),
        (D5, "c"): (None, None, None, "Micro Cap"),
        (D7, "a"): (60.0, 0.1, 97.5, "Large Cap"),
        (D7, "b"): (12.5, 0.0, 2.5, "Mid Cap"),
        (D7, "d"): (75.0, None, 0.0, "Micro Cap"),
    }


def test_dimensions(example):
    _, star = example
    coins = {r["coin_id"]: r["market_cap_category"] for r in star.dim_coin.collect()}
    assert coins == {"a": "Large Cap", "b": "Mid Cap", "c": "Micro Cap", "d": "Micro Cap"}
    dates = {r["date_id"]: (r["day_of_week"], r["day_name"], r["is_weekend"]) for r in star.dim_date.collect()}
    assert dates == {20240105: (6, "Friday", False), 20240107: (1, "Sunday", True)}


def test_measures(example):
    _, star = example
    m = slice_measures(star).first()
    assert m["total_market_cap"] == 80_000_000_000
    assert m["total_volume_24h"] == 7_400_001_010
    assert m["avg_price_vs_ath_pct"] == pytest.approx(44.5)
    assert m["top_coin"] == "Alpha"
    assert m["avg_price_change_7d"] == pytest.approx(1.0)
    assert m["large_cap_dominance_pct"] == pytest.approx(86.25)


def test_dominance_sliced_by_tier_keeps_its_own_filter(example):
    _, star = example
    rows = {r["market_cap_category"]: r["large_cap_dominance_pct"]
            for r in slice_measures(star, ["market_cap_category"], None, ["large_cap_dominance_pct"]).collect()}
    assert rows["Mid Cap"] == pytest.approx(69 / 11 * 100)
    assert rows["Large Cap"] == pytest.approx(100.0)


def test_date_filter_gives_a_point_in_time_total(example):
    _, star = example
    one_day = slice_measures(star, [], {"ingestion_date": [dt.date(2024, 1, 7)]}, ["total_market_cap"]).first()
    assert one_day["total_market_cap"] == 40_000_000_000


def test_reports(example):
    _, star = example
    assert total_cap(star).first()["total_market_cap"] == 80_000_000_000
    assert top_coin(star).first()["top_coin"] == "Alpha"
    tiers = [(r["market_cap_category"], int(r["total_market_cap"])) for r in cap_by_tier(star).collect()]
    assert tiers == [("Large Cap", 69_000_000_000), ("Mid Cap", 11_000_000_000), ("Micro Cap", 0)]


def test_top_coin_without_rows_is_one_null_row(example, spark):
    _, star = example
    empty = top_coin(star, {"name": ["nobody"]}).collect()
    assert len(empty) == 1 and empty[0]["top_coin"] is None
