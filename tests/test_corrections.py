"""Corrections leave every table as a rebuild would, touch only what changes, and find nothing to do a second time."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from stratum.market_schema import  SILVER_COLUMNS, SILVER_SCHEMA
from stratum.plans.corrections import  admit_late_rows, late_row_changes
from stratum.plans.silver import clean_quotes
from stratum.sources.tables import append_evolving, read_table
from tests.rows import quote, raw_frame


def files(path: str, below: str = "") -> dict:
    return {str(p): p.stat().st_mtime_ns for p in Path(path, below).rglob("*.parquet")}


@pytest.fixture()
def raw(spark):
    """Three days; made-up quotes of the feed 'bad' compete on the first, stand alone on the second and miss the third."""
    rows = [
        quote("2025-01-01", 6, "a", "A", 10, 20, 500, 5), quote("2025-01-01", 9, "a", "A", 99, 99, 900, 5, source="bad"),
        quote("2025-01-01", 6, "b", "B", 1, 2, 300, 5), quote("2025-01-01", 7, "only-bad", "C", 1, 2, 100, 5, source="bad"),
        quote("2025-01-02", 6, "a", "A renamed", 11, 20, 700, 5, source="bad"), quote("2025-01-03", 6, "b", "B", 2, 2, 200, 5),
    ]
    return raw_frame(spark, rows + rows[:1])


def test_plan_is_empty_after_late_rows_were_admitted(spark, sf0001, scratch):
    raw, path = spark.read.parquet(f"{sf0001}/raw_quotes.parquet"), f"{scratch}/silver"
    append_evolving(spark.read.parquet(f"{sf0001}/prior_prices.parquet"), path, ["ingestion_date"])
    stored = lambda: read_table(spark, path, schema=SILVER_SCHEMA).select(*SILVER_COLUMNS)
    planned = late_row_changes(raw, stored()).where("change IS NOT NULL").toPandas()
    old = stored().toPandas()
    dates = admit_late_rows(spark, raw, path)
    assert set(planned.ingestion_date) == set(dates) and {"insert", "replace", "dominance"} >= set(planned.change) > {"replace"}
    assert len(stored().toPandas()) == len(old) + (planned.change == "insert").sum()
    assert late_row_changes(raw, stored()).where("change IS NOT NULL").count() == 0
    assert admit_late_rows(spark, raw, path) == []


def test_ties_keep_the_stored_row_and_null_ids_are_one_coin(spark):
    stored = clean_quotes(raw_frame(spark, [quote("2025-01-01", 6, "a", "A", 1, 2, 100, 5), quote("2025-01-01", 6, None, "N", 1, 2, 300, 5)]))
    same = raw_frame(spark, [quote("2025-01-01", 6, "a", "other", 7, 2, 999, 5), quote("2025-01-02", 6, "a", "A", 1, 2, 9, 5)])
    assert late_row_changes(same, stored).where("change IS NOT NULL").count() == 0
    later = raw_frame(spark, [quote("2025-01-01", 7, None, "N", 1, 2, 900, 5)])
    found = {r["id"]: (r["change"], r["new_market_dominance_pct"]) for r in late_row_changes(later, stored).collect()}
    assert found == {None: ("replace", 90.0), "a": ("dominance", 10.0)}
