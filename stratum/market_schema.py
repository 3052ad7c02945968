"""The market-data contract: payload fields, table columns and tier bounds."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 payload fields a market API response must carry, in contract order, with their types.
CONTRACT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("symbol", T.StringType()),
    ("name", T.StringType()),
    ("current_price", T.DoubleType()),
    ("market_cap", T.LongType()),
    ("market_cap_rank", T.IntegerType()),
    ("total_volume", T.LongType()),
    ("high_24h", T.DoubleType()),
    ("low_24h", T.DoubleType()),
    ("price_change_24h", T.DoubleType()),
    ("price_change_percentage_24h", T.DoubleType()),
    ("price_change_percentage_7d_in_currency", T.DoubleType()),
    ("price_change_percentage_30d_in_currency", T.DoubleType()),
    ("circulating_supply", T.DoubleType()),
    ("total_supply", T.DoubleType()),
    ("max_supply", T.DoubleType()),
    ("ath", T.DoubleType()),
    ("last_updated", T.StringType()),
]
CONTRACT_NAMES = [name for name, _ in CONTRACT_FIELDS]
INTEGER_FIELDS = [n for n, t in CONTRACT_FIELDS if isinstance(t, (T.LongType, T.IntegerType))]
DOUBLE_FIELDS = [n for n, t in CONTRACT_FIELDS if isinstance(t, T.DoubleType)]
TEXT_FIELDS = [n for n, t in CONTRACT_FIELDS if isinstance(t, T.StringType)]

# Lineage columns stamped on every raw row.
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("ingestion_ts", T.TimestampType()),
    ("ingestion_date", T.DateType()),
    ("source", T.StringType()),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CONTRACT_FIELDS + LINEAGE_FIELDS])
RAW_COLUMNS = RAW_SCHEMA.names

# Columns the cleaned table fills with 0.0 when missing.
ZERO_FILLED = [
    "price_change_percentage_7d_in_currency",
    "price_change_percentage_30d_in_currency",
    "total_supply",
    "max_supply",
]
DERIVED_COLUMNS = [
    "price_vs_ath_pct",
    "volume_to_market_cap_ratio",
    "market_dominance_pct",
    "market_cap_category",
]
SILVER_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

# Market-cap tiers: lower bound in USD (inclusive) and label, largest first; below all is Micro Cap.
TIER_BOUNDS = [
    (10_000_000_000, "Large Cap"),
    (1_000_000_000, "Mid Cap"),
    (100_000_000, "Small Cap"),
]
TIER_DEFAULT = "Micro Cap"
TIERS = [label for _, label in TIER_BOUNDS] + [TIER_DEFAULT]
LARGE_CAP = "Large Cap"

DIM_COIN_COLUMNS = [
    "coin_id", "symbol", "name", "current_rank", "market_cap_category",
    "ath", "circulating_supply", "max_supply", "total_supply",
]
DIM_DATE_COLUMNS = [
    "ingestion_date", "date_id", "year", "quarter", "month", "month_name",
    "week_of_year", "day_of_week", "day_name", "is_weekend",
]
FACT_COLUMNS = [
    "coin_id", "date_id", "ingestion_date", "current_price", "market_cap", "total_volume",
    "high_24h", "low_24h", "price_change_24h", "price_change_percentage_24h",
    "price_change_pct_7d", "price_change_pct_30d", "price_vs_ath_pct",
    "volume_to_market_cap_ratio", "market_dominance_pct",
]
FACT_NUMERIC = FACT_COLUMNS[3:]


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Stored table schemas, so reads need no schema inference over every file.
SILVER_SCHEMA = _schema(
    [(n, T.TimestampType() if n == "last_updated" else t) for n, t in CONTRACT_FIELDS]
    + LINEAGE_FIELDS
    + [
        ("price_vs_ath_pct", T.DoubleType()),
        ("volume_to_market_cap_ratio", T.DoubleType()),
        ("market_dominance_pct", T.DoubleType()),
        ("market_cap_category", T.StringType()),
    ]
)
FACT_SCHEMA = _schema(
    [("coin_id", T.StringType()), ("date_id", T.IntegerType()), ("ingestion_date", T.DateType())]
    + [(c, T.LongType() if c in ("market_cap", "total_volume") else T.DoubleType()) for c in FACT_NUMERIC]
)
DIM_COIN_SCHEMA = _schema([
    ("coin_id", T.StringType()), ("symbol", T.StringType()), ("name", T.StringType()),
    ("current_rank", T.IntegerType()), ("market_cap_category", T.StringType()), ("ath", T.DoubleType()),
    ("circulating_supply", T.DoubleType()), ("max_supply", T.DoubleType()), ("total_supply", T.DoubleType()),
])
DIM_DATE_SCHEMA = _schema([
    ("ingestion_date", T.DateType()), ("date_id", T.IntegerType()), ("year", T.IntegerType()),
    ("quarter", T.IntegerType()), ("month", T.IntegerType()), ("month_name", T.StringType()),
    ("week_of_year", T.IntegerType()), ("day_of_week", T.IntegerType()), ("day_name", T.StringType()),
    ("is_weekend", T.BooleanType()),
])
