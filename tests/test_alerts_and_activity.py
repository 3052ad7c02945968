"""Alerts hold whatever the order of files, coin counts come from stored summaries, calendar filters skip fact partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratum.plans.activity import SUMMARIES, coins_in_last_days, summarise_new_dates
from stratum.plans.measures import slice_measures
from stratum.plans.silver import clean_quotes
from stratum.plans.star import load_gold, read_star
from stratum.plans.tier_history import cap_by_both_tiers
from stratum.streaming.alerts import stream_alerts
from stratum.sources.tables import read_table
from tests.rows import quote, raw_frame


def alerts_after(spark, root, *files):
    """Alerts (coin, hour, previous hour, change) after each file arrived in turn, with a stop in between."""
    for number, rows in enumerate(files):
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/landing/{number}")
    found = []
    for number in range(len(files)):
        alerts = stream_alerts(spark, f"{root}/landing/{{{','.join(map(str, range(number + 1)))}}}", f"{root}/out")
        found.append(sorted((r["id"], r["ingestion_ts"].day, r["previous_ts"].day, round(r["change_pct"])) for r in alerts.collect()))
    return found


def test_late_quotes_change_and_withdraw_alerts(spark, scratch):
    first = [quote("2025-01-01", 23, "a", "A", 100, 1, 1, 1), quote("2025-01-02", 22, "a", "A", 110, 1, 1, 1),
             quote("2025-01-03", 23, "a", "A", 200, 1, 1, 1), quote("2025-01-02", 22, "b", "B", float("nan"), 1, 1, 1)]
    between = [quote("2025-01-02", 3, "a", "A", 107, 1, 1, 1), quote("2025-01-02", 22, "a", "A", 130, 1, 1, 1)]
    later = [quote("2025-01-03", 1, "a", "A", 109, 1, 1, 1)]
    assert alerts_after(spark, f"{scratch}/one", first, between, later) == [
        [("a", 2, 1, 10)], [("a", 2, 1, 7)], [("a", 2, 1, 7), ("a", 3, 3, 83)]
    ]
    assert alerts_after(spark, f"{scratch}/two", later, between, first)[-1] == [("a", 2, 1, 7), ("a", 3, 3, 83)]


def test_an_alert_that_was_the_only_one_of_its_day_goes(spark, scratch):
    first = [quote("2025-01-01", 12, "a", "A", 100, 1, 1, 1), quote("2025-01-02", 6, "a", "A", 106, 1, 1, 1)]
    assert alerts_after(spark, scratch, first, [quote("2025-01-02", 2, "a", "A", 103, 1, 1, 1)]) == [[("a", 2, 1, 6)], []]


def test_coin_counts_come_from_summaries_that_only_grow(spark, scratch):
    start = dt.date(2025, 1, 1)
    days = [0, 1, 2, 5, 9, 40]
    ids = lambda day: range(100 * day, 100 * day + 3000)
    raw = spark.createDataFrame([(f"coin{i}", start + dt.timedelta(day)) for day in days for i in ids(day)], "id string, ingestion_date date")
    assert len(summarise_new_dates(spark, raw.where(F.col("ingestion_date") < "2025-01-08"), scratch)) == 4
    assert len(summarise_new_dates(spark, raw, scratch)) == 2 and summarise_new_dates(spark, raw, scratch) == []
    summaries = read_table(spark, scratch, schema=SUMMARIES)
    assert summaries.agg(F.max(F.length("coins"))).first()[0] < 17_000
    found = {r["ingestion_date"]: r for r in coins_in_last_days(summaries, [1, 7, 30]).collect()}
    assert len(found) == len(days)
    for day in days:
        for period in (1, 7, 30):
            exact = len({i for other in days if day - period < other <= day for i in ids(other)})
            assert abs(found[start + dt.timedelta(day)][f"coins_{period}d"] - exact) <= 0.05 * exact


def test_calendar_filters_prune_the_stored_fact(spark, sf0001, scratch):
    load_gold(spark, clean_quotes(spark.read.parquet(f"{sf0001}/raw_quotes.parquet")), scratch)
    star = read_star(spark, scratch)
    by_month = slice_measures(star, ["month"], {"year": [2025]}, ["total_market_cap"])
    assert "dynamicpruning" in by_month._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r["month"] for r in by_month.collect()) == [1, 2, 3]


def test_tiers_apply_from_the_day_they_change(spark):
    fact = spark.createDataFrame(
        [("a", dt.date(2025, 1, d), cap) for d, cap in ((1, 5), (2, None), (9, 7))] + [("b", dt.date(2025, 1, 2), 1)],
        "coin_id string, ingestion_date date, market_cap long")
    versions = spark.createDataFrame(
        [("a", dt.date(2025, 1, 1), dt.date(2025, 1, 8), "Small Cap"), ("a", dt.date(2025, 1, 9), None, "Mid Cap"),
         ("b", dt.date(2025, 1, 2), None, "Small Cap")], "id string, valid_from date, valid_to date, market_cap_category string")
    coins = versions.where("valid_to IS NULL").select(F.col("id").alias("coin_id"), "market_cap_category")
    found = {r["market_cap_category"]: tuple(r)[3:] for r in cap_by_both_tiers(fact, versions, coins).collect()}
    assert found == {"Small Cap": (6, 1, 2, 1), "Mid Cap": (7, 12, 1, 1)}
