"""Long chains, constant series and repeated loads."""

from __future__ import annotations

import datetime as dt
import random

from stratum.operators.components import connected_components
from stratum.operators.correlation import correlated_pairs


def test_a_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 501), (7, 7), (None, 3)], "src int, dst int")
    found = {r["vertex"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(201)}, 500: 500, 501: 500}


def test_a_series_constant_over_the_shared_dates_has_no_correlation(spark):
    day = [dt.date(2025, 1, 1) + dt.timedelta(days=k) for k in range(12)]
    rows = [("a", day[k], 0.1 if k < 8 else float(k)) for k in range(12)] + [("b", day[k], 0.3 * k) for k in range(8)]
    found = correlated_pairs(spark.createDataFrame(rows, "id string, d date, x double"), "id", "d", "x", 3, None).collect()
    assert [(r["common_dates"], r["correlation"]) for r in found] == [(8, None)]


def test_series_in_several_blocks_are_connected_by_fewer_pairs_than_there_are_series(spark):
    # Made up for the test: every third series is the same but for its scale, and the others are their own noise.
    rng = random.Random(5)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    shared = [rng.gauss(0, 1) for _ in days]
    rows = [(f"c{k:02d}", day, x * (k + 1) if k % 3 == 0 else rng.gauss(0, 1)) for k in range(60) for day, x in zip(days, shared)]
    series = spark.createDataFrame(rows, "id string, d date, x double")
    every = correlated_pairs(series, "id", "d", "x", 30, 0.8, block_size=16).collect()
    assert len(every) == 20 * 19 // 2
    few = correlated_pairs(series, "id", "d", "x", 30, 0.8, block_size=60, connecting=True)
    assert few.count() == 19 and {(r["id_a"], r["id_b"]) for r in few.collect()} <= {(r["id_a"], r["id_b"]) for r in every}
    spread = connected_components(correlated_pairs(series, "id", "d", "x", 30, 0.8, block_size=16, connecting=True), "id_a", "id_b")
    assert {tuple(r) for r in spread.collect()} == {(f"c{k:02d}", "c00") for k in range(0, 60, 3)}
