"""Property test: deduplication of random raw rows equals a plain-Python choice of the latest row."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratum.plans.silver import surviving_quotes
from tests.rows import quote, raw_frame

ROW = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from(["2024-05-01", "2024-05-02"]),
    st.integers(min_value=0, max_value=3),
    st.sampled_from([None, "2024-05-01T00:00:01.000Z", "2024-05-01T00:00:02.000Z", "junk"]),
    st.integers(min_value=1, max_value=1000),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_latest_row_per_coin_and_day(spark, rows):
    built = [quote(day, hour, coin, coin, price, 10, 1, 1, 0.0, last_updated=lu) for coin, day, hour, lu, price in rows]
    got = {(r["id"], r["ingestion_date"].isoformat()): (r["ingestion_ts"].hour, r["current_price"])
           for r in surviving_quotes(raw_frame(spark, built)).collect()}
    want = {}
    for coin, day, hour, lu, price in rows:
        parsed = lu if lu and lu.endswith("Z") else None
        rank = (hour, parsed is not None, parsed or "", float(price))
        key = (coin, day)
        if key not in want or rank > want[key][0]:
            want[key] = (rank, (hour, float(price)))
    assert got == {k: v for k, (_, v) in want.items()}
