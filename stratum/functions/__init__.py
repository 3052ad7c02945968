"""Column expressions: everything here returns a ``Column`` and stays inside whole-stage codegen."""

from stratum.functions.columns import (
    calendar_columns,
    classify_tier,
    date_key,
    exact_sum,
    liquidity_ratio,
    normalize_symbol,
    parse_iso_utc,
    price_vs_peak,
    scale_billions,
    share_pct,
)
