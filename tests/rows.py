"""Small raw quote tables built by tests."""

from __future__ import annotations

import datetime as dt

from stratum.market_schema import RAW_SCHEMA

UTC = dt.timezone.utc


def quote(day: str, hour: int, coin: str, name: str, price, ath, cap, volume, chg7=None, *, symbol=None,
          minute: int = 0, last_updated: str | None = "auto", chg24=0.0, source="markets_api", rank=1,
          total_supply=1.0, max_supply=1.0, chg30=1.0):
    ts = dt.datetime.fromisoformat(f"{day}T{hour:02d}:{minute:02d}:00").replace(tzinfo=UTC)
    lu = ts.strftime("%Y-%m-%dT%H:%M:%S.000Z") if last_updated == "auto" else last_updated
    return (
        coin, symbol or coin, name, float(price) if price is not None else None, cap, rank, volume,
        None, None, None, chg24, chg7, chg30, 1.0, total_supply, max_supply,
        float(ath) if ath is not None else None, lu, ts, ts.date(), source,
    )


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
