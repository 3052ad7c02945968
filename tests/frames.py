"""Comparing a Spark result with an expected table as multisets of rows, with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)) or (hasattr(v, "dtype") and getattr(v, "shape", None) == ()):
        f = float(v)
        if math.isnan(f):
            return None
        return f
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _is_null(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and _is_null(v)) else v for v in rec))
    return out


def _sort_key(row):
    # Floats are rounded for ordering only, so that near-equal values sort alike.
    return tuple(
        (0, "") if x is None else (1, f"{x:.6g}") if isinstance(x, float) else (2, str(x)) for x in row
    )


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-6,
            digits: int = 6) -> list[str]:
    """Problems found comparing two result tables as multisets (empty when they agree)."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
        return problems
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
    cols = list(actual.columns)
    a = sorted((tuple(_norm(v, digits) for v in r) for r in rows_of(actual, cols)), key=_sort_key)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in rows_of(expected, cols)), key=_sort_key)
    bad = 0
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs:\n  got  {ra}\n  want {re_}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
