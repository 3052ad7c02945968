"""Scalar column expressions used by the market jobs.

All are built-in Spark expressions, so they run in the JVM under whole-stage codegen.  Divisions go
through ``try_divide`` so that a zero or NULL divisor yields NULL under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.market_schema import TIER_BOUNDS, TIER_DEFAULT

# ISO-8601 instant as the market API writes it: date, 'T', time, optional fraction, then 'Z'.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_symbol(c: Column | str) -> Column:
    """Upper-cased ticker; surrounding spaces are kept as sent."""
    return F.upper(_col(c))


def parse_iso_utc(c: Column | str) -> Column:
    """ISO text ending in ``Z`` as a UTC instant; any other text gives NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(c))


def price_vs_peak(price: Column | str, ath: Column | str) -> Column:
    """Price as a percent of the all-time high, 2 dp; 100 is at the peak and it is not capped."""
    return F.round(F.try_divide(_col(price), _col(ath)) * F.lit(100.0), 2)


def liquidity_ratio(volume: Column | str, cap: Column | str) -> Column:
    """24h volume over market cap, 4 dp (a ratio, not a percentage)."""
    return F.round(F.try_divide(_col(volume).cast("double"), _col(cap).cast("double")), 4)


def share_pct(part: Column | str, total: Column | str, digits: int | None = 4) -> Column:
    """``part / total * 100``, rounded to ``digits`` (None keeps it unrounded)."""
    value = F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100.0)
    return value if digits is None else F.round(value, digits)


def scale_billions(c: Column | str) -> Column:
    """USD amount in billions, 2 dp."""
    return F.round(F.try_divide(_col(c).cast("double"), F.lit(1e9)), 2)


def classify_tier(cap: Column | str) -> Column:
    """Market-cap tier; bounds are inclusive, and NULL, zero or negative caps are Micro Cap."""
    cap = _col(cap)
    expr = None
    for bound, label in TIER_BOUNDS:
        cond = cap >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TIER_DEFAULT)


def exact_sum(c: Column | str) -> Column:
    """Sum of a long column as decimal(38,0): exact and free of long overflow at any scale."""
    return F.sum(_col(c).cast("decimal(38,0)"))


def date_key(d: Column | str) -> Column:
    """``yyyyMMdd`` as an integer, from integer date parts (no string formatting)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column | str) -> list[Column]:
    """The date dimension's attributes of a date column, in dimension order.

    week_of_year is the ISO week while year stays the calendar year; day_of_week runs from
    Sunday 1 to Saturday 7 and weekends are days 1 and 7.
    """
    d = _col(d)
    dow = F.dayofweek(d)
    return [
        d.alias("ingestion_date"),
        date_key(d).alias("date_id"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
    ]
