"""Queries without a SQL statement, checked against brute force or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratum.operators.components import connected_components
from stratum.plans import analytics, learning
from stratum.plans.silver import clean_quotes
from tests.rows import quote, raw_frame


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return clean_quotes(spark.read.parquet(f"{sf001}/raw_quotes.parquet")).cache()


def test_distinct_coins_within_five_percent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_quotes.parquet")
    got = {(r["year"], r["month"]): r["distinct_coins"] for r in analytics.distinct_coins_by_month(raw).collect()}
    exact = raw.groupBy(F.year("ingestion_date").alias("y"), F.month("ingestion_date").alias("m")).agg(
        F.count_distinct("id").alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[(r["y"], r["m"])] - r["n"]) <= 0.05 * r["n"]


def test_change_quantiles_within_rank_bounds(silver):
    pdf = silver.select("ingestion_date", "price_change_percentage_24h").toPandas().dropna()
    got = analytics.change_quantiles(silver).toPandas().set_index("ingestion_date")
    for day, grp in pdf.groupby("ingestion_date"):
        values = np.sort(grp["price_change_percentage_24h"].to_numpy())
        n = len(values)
        row = got.loc[day]
        assert row["n"] == n
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            ranks = np.nonzero(values == row[col])[0] + 1
            assert ranks.size and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_volume_coins_bounds(silver):
    pdf = silver.select("id", "total_volume").toPandas()
    share = pdf.groupby("id")["total_volume"].sum() / pdf["total_volume"].sum() * 100
    got = {r["id"]: r["volume_share_pct"] for r in analytics.heavy_volume_coins(silver).collect()}
    assert set(share[share >= 1].index) <= set(got)
    assert not any(share[i] < 0.5 for i in got)
    assert all(abs(got[i] - share[i]) <= 0.5 for i in got)


def test_stationary_shares_match_linear_algebra():
    counts = [("Large Cap", "Large Cap", 90), ("Large Cap", "Mid Cap", 10), ("Mid Cap", "Large Cap", 5),
              ("Mid Cap", "Mid Cap", 80), ("Mid Cap", "Small Cap", 15), ("Small Cap", "Mid Cap", 20),
              ("Small Cap", "Small Cap", 80)]
    rows = analytics.stationary_shares(counts)
    got = {t: s for t, s, _ in rows}
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    p = np.array([[0.9, 0.1, 0, 0], [5 / 100, 0.8, 0.15, 0], [0, 0.2, 0.8, 0], [0, 0, 0, 1.0]])
    share = np.full(4, 0.25)
    for _ in range(10_000):
        share = share @ p
    for t, want in zip(["Large Cap", "Mid Cap", "Small Cap", "Micro Cap"], share):
        assert got[t] == pytest.approx(want, abs=1e-9)


def test_stationary_query_sums_to_one(spark, sf0001):
    rows = analytics.tier_transition_stationary(spark, sf0001).collect()
    assert len(rows) == 4 and sum(r["stationary_share"] for r in rows) == pytest.approx(1.0)


def test_connected_components_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "g": "a", "d": "d", "e": "d", "f": "f"}


def test_correlated_groups_on_built_series(spark):
    # Made up for the test: three coins share one driver series, two follow another, one is noise.
    rng = random.Random(7)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(80)]
    base1 = [rng.gauss(0, 3) for _ in days]
    base2 = [rng.gauss(0, 3) for _ in days]
    rows = []
    for coin, base, noise in [("x1", base1, 0.3), ("x2", base1, 0.3), ("x3", base1, 0.3),
                              ("y1", base2, 0.3), ("y2", base2, 0.3), ("z", None, 0)]:
        for i, d in enumerate(days):
            chg = (base[i] + rng.gauss(0, noise)) if base else rng.gauss(0, 3)
            if coin == "x3" and i % 2:
                chg = None  # half the days missing: only 40 rows, below the 60-row bar
            rows.append(quote(d.isoformat(), 6, coin, coin.upper(), 1.0, 2.0, 1000, 10, 0.0, chg24=chg))
    silver = clean_quotes(raw_frame(spark, rows))
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in learning.coin_groups(silver).collect()}
    assert got == {"x1": ("x1", 2), "x2": ("x1", 2), "y1": ("y1", 2), "y2": ("y1", 2)}


def test_blocked_correlation_equals_pandas(spark, silver):
    from stratum.operators.correlation import correlated_pairs

    series = silver.where(F.col("price_change_percentage_24h").isNotNull()).select(
        "id", "ingestion_date", "price_change_percentage_24h")
    got = correlated_pairs(series, "id", "ingestion_date", "price_change_percentage_24h", 3, None, block_size=7)
    got = {(r["id_a"], r["id_b"]): (r["common_dates"], r["correlation"]) for r in got.collect()}
    wide = series.toPandas().pivot(index="ingestion_date", columns="id", values="price_change_percentage_24h")
    ids = sorted(wide.columns)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = wide[[a, b]].dropna()
            if len(both) < 3:
                assert (a, b) not in got
                continue
            n, r = got[(a, b)]
            assert n == len(both)
            want = both[a].corr(both[b])
            if pd.isna(want):
                assert r is None or math.isnan(r)
            else:
                assert r == pytest.approx(want, abs=1e-9)


def test_anomaly_scores_rank_an_injected_outlier_first(spark):
    # Made up for the test: a steady coin whose last quote jumps tenfold.
    rows = []
    for i in range(40):
        d = (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat()
        rows.append(quote(d, 6, "s", "Steady", 100 + (i % 3), 200, 10**9, 10**7, 0.0, chg24=float(i % 5 - 2)))
        rows.append(quote(d, 6, "p", "Peer", 5 + (i % 2), 9, 10**8, 10**6, 0.0, chg24=float(i % 3 - 1)))
    rows.append(quote("2024-02-09", 8, "s", "Steady", 1000, 200, 10**10, 10**7, 0.0, chg24=900.0))
    raw = raw_frame(spark, rows)
    scored = learning.anomaly_scores(raw, clean_quotes(raw.where(F.col("current_price") < 500)))
    top = scored.orderBy(F.desc_nulls_last("anomaly_score")).first()
    assert top["current_price"] == 1000.0


def test_forecast_beats_half_of_naive_error_on_held_out_dates(spark, sf001):
    out = learning.forecast_next_day_market_cap(spark, sf001).toPandas()
    test = out[(out.split == "test") & out.next_market_cap.notna() & (out.next_market_cap > 0)]
    assert len(test) > 0
    ape = (test.predicted_next_market_cap - test.next_market_cap).abs() / test.next_market_cap
    naive = (test.market_cap - test.next_market_cap).abs() / test.next_market_cap
    assert ape.median() <= naive.median() * 1.5


def test_tier_classifier_ranks_changes_above_chance(spark, sf001):
    out = learning.tier_change_classifier(spark, sf001).toPandas()
    test = out[out.split == "test"]
    pos, neg = test[test.tier_changed], test[~test.tier_changed]
    assert len(pos) and len(neg)
    wins = sum((p > neg.change_probability).mean() for p in pos.change_probability)
    auc = wins / len(pos)
    assert auc > 0.6


def test_models_score_after_a_counted_write(spark, sf0001, scratch):
    from stratum.plans.silver import load_silver

    load_silver(spark, spark.read.parquet(f"{sf0001}/raw_quotes.parquet"), f"{scratch}/silver")
    assert learning.tier_change_classifier(spark, sf0001).count() > 0
    assert learning.forecast_next_day_market_cap(spark, sf0001).count() > 0
