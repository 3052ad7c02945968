"""Incremental loads: reruns change nothing, day-by-day equals one bulk load, repairs touch only their dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratum.market_schema import SILVER_COLUMNS
from stratum.plans.silver import clean_quotes, load_silver, reload_silver_dates
from stratum.plans.star import load_gold, read_star
from stratum.sources.tables import read_table
from tests.frames import compare
from tests.rows import quote, raw_frame


def _raw(spark, folder):
    return spark.read.parquet(f"{folder}/raw_quotes.parquet")


def test_rerun_writes_nothing(spark, sf0001, scratch):
    raw = _raw(spark, sf0001)
    first = load_silver(spark, raw, f"{scratch}/silver")
    again = load_silver(spark, raw, f"{scratch}/silver")
    assert first.status == "LOADED" and first.rows_written > 0
    assert again.status == "UP_TO_DATE" and again.rows_written == 0
    assert read_table(spark, f"{scratch}/silver").count() == first.rows_written


def test_day_by_day_equals_bulk(spark, sf0001, scratch):
    raw = _raw(spark, sf0001)
    days = sorted(r[0] for r in raw.select("ingestion_date").distinct().collect())
    cut = days[len(days) // 2]
    load_silver(spark, raw.where(F.col("ingestion_date") <= cut), f"{scratch}/stepwise")
    load_silver(spark, raw, f"{scratch}/stepwise")
    stepwise = read_table(spark, f"{scratch}/stepwise", SILVER_COLUMNS).select(*SILVER_COLUMNS).toPandas()
    bulk = clean_quotes(raw).toPandas()
    assert not compare(stepwise, bulk)


def test_late_rows_for_a_loaded_date_are_ignored(spark, sf0001, scratch):
    raw = _raw(spark, sf0001)
    day = raw.agg(F.min("ingestion_date")).first()[0]
    load_silver(spark, raw.where(F.col("ingestion_date") == day).limit(1), f"{scratch}/s")
    load_silver(spark, raw, f"{scratch}/s")
    stored = read_table(spark, f"{scratch}/s")
    assert stored.where(F.col("ingestion_date") == day).count() == 1


def test_repartitioning_changes_nothing(spark, sf0001):
    raw = _raw(spark, sf0001)
    a = clean_quotes(raw).toPandas()
    b = clean_quotes(raw.repartition(7, "source")).toPandas()
    assert not compare(a, b)


def test_keys_unique_and_dominance_sums_to_100(spark, sf0001):
    silver = clean_quotes(_raw(spark, sf0001))
    assert silver.count() == silver.select("id", "ingestion_date").distinct().count()
    sums = silver.groupBy("ingestion_date").agg(F.sum("market_dominance_pct").alias("s")).collect()
    assert all(abs(r["s"] - 100) < 0.01 * 50 for r in sums if r["s"] is not None)


def test_repair_rewrites_only_listed_dates(spark, sf0001, scratch):
    raw = _raw(spark, sf0001)
    path = f"{scratch}/silver"
    load_silver(spark, raw, path)
    days = sorted(r[0] for r in raw.select("ingestion_date").distinct().collect())
    target, other = days[0], days[1]
    before = read_table(spark, path).where(F.col("ingestion_date") == other).toPandas()
    reload_silver_dates(spark, raw, path, [target, dt.date(1999, 1, 1)])
    after = read_table(spark, path)
    assert not compare(after.where(F.col("ingestion_date") == other).toPandas(), before)
    assert after.where(F.col("ingestion_date") == target).count() == clean_quotes(
        raw.where(F.col("ingestion_date") == target)
    ).count()


def test_gold_catches_up_and_has_no_orphans(spark, sf0001, scratch):
    raw = _raw(spark, sf0001)
    load_silver(spark, raw, f"{scratch}/silver")
    silver = read_table(spark, f"{scratch}/silver")
    first = load_gold(spark, silver, f"{scratch}/gold")
    again = load_gold(spark, silver, f"{scratch}/gold")
    assert first.fact_rows_written == silver.count() and again.fact_rows_written == 0
    star = read_star(spark, f"{scratch}/gold")
    assert star.fact.join(star.dim_coin, "coin_id", "left_anti").count() == 0
    assert star.fact.join(star.dim_date, "date_id", "left_anti").count() == 0


def test_merged_coin_dimension_equals_a_rebuild(spark, sf0001):
    from stratum.market_schema import DIM_COIN_COLUMNS
    from stratum.plans.star import build_dim_coin, merge_dim_coin_rows

    prior = spark.read.parquet(f"{sf0001}/prior_prices.parquet")
    raw = _raw(spark, sf0001)
    loaded = [r[0] for r in prior.select("ingestion_date").distinct().collect()]
    new_rows = clean_quotes(raw.where(~F.col("ingestion_date").isin(loaded)))
    merged = merge_dim_coin_rows(build_dim_coin(prior, keep_date=True), new_rows).select(*DIM_COIN_COLUMNS)
    rebuilt = build_dim_coin(prior.select(*SILVER_COLUMNS).unionByName(new_rows.select(*SILVER_COLUMNS)))
    assert not compare(merged.toPandas(), rebuilt.toPandas())


def test_a_new_dimension_row_wins_over_a_stored_one_of_its_date(spark):
    from stratum.plans.star import build_dim_coin, merge_dim_coin_rows

    rows = lambda name, *coins: clean_quotes(raw_frame(spark, [quote(day, 1, c, name, 1, 2, 100, 5) for c, day in coins]))
    stored = build_dim_coin(rows("Zeta", ("a", "2025-01-02"), ("b", "2025-01-03"), ("c", "2025-01-01")), keep_date=True)
    merged = merge_dim_coin_rows(stored, rows("Alpha", ("a", "2025-01-02"), ("b", "2025-01-02"), ("d", "2025-01-02")))
    assert {r["coin_id"]: r["name"] for r in merged.collect()} == {"a": "Alpha", "b": "Zeta", "c": "Zeta", "d": "Alpha"}


def test_as_of_after_the_last_date_equals_the_dimension(spark, sf0001):
    from stratum.plans.star import as_of_dim_coin, build_dim_coin

    silver = clean_quotes(_raw(spark, sf0001))
    as_of = as_of_dim_coin(silver, dt.date(2030, 1, 1)).drop("as_of_source_date")
    assert not compare(as_of.toPandas(), build_dim_coin(silver).toPandas())


def test_append_once_skips_loaded_batches_and_rejects_null_dates(spark, sf0001, scratch):
    import pytest

    from stratum.sources.tables import append_once

    raw = _raw(spark, sf0001)
    first = append_once(spark, raw, f"{scratch}/raw", "ingestion_date")
    again = append_once(spark, raw, f"{scratch}/raw", "ingestion_date")
    assert first.status == "LOADED" and first.rows_written == raw.count()
    assert again.status == "UP_TO_DATE" and again.rows_written == 0 and again.skipped_batches == first.written_batches
    with pytest.raises(ValueError):
        append_once(spark, raw.withColumn("ingestion_date", F.lit(None).cast("date")), f"{scratch}/x", "ingestion_date")


def test_hot_coin_with_a_third_of_rows_keeps_its_latest_poll(spark):
    from tests.rows import quote, raw_frame

    rows = [quote("2024-03-01", i // 60, "hot", "Hot", 100 + (i * 37) % 300, 200, 10**10 + i, 10, 0.0,
                  minute=i % 60) for i in range(300)]
    rows += [quote("2024-03-01", 6, f"c{i}", f"C{i}", 1, 2, 10**8, 1, 0.0) for i in range(600)]
    raw = raw_frame(spark, rows).repartition(16)
    hot = clean_quotes(raw).where("id = 'hot'").collect()
    latest = max(rows[:300], key=lambda r: (r[18], r[17]))
    assert len(hot) == 1 and hot[0]["current_price"] == latest[3]
    assert clean_quotes(raw).count() == 601
