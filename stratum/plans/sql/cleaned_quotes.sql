-- The cleaned quote table computed from raw_quotes in plain SQL (DuckDB dialect).
-- One row per (id, ingestion_date): latest ingestion_ts, then latest parsed last_updated, then the
-- remaining columns in table order (NULL lowest); fills, upper-cased ticker, derived ratios, dominance and tier.
cleaned_quotes AS (
  SELECT
    id, upper(symbol) AS symbol, name, current_price, market_cap, market_cap_rank, total_volume,
    high_24h, low_24h, price_change_24h, price_change_percentage_24h,
    coalesce(price_change_percentage_7d_in_currency, 0.0) AS price_change_percentage_7d_in_currency,
    coalesce(price_change_percentage_30d_in_currency, 0.0) AS price_change_percentage_30d_in_currency,
    circulating_supply, coalesce(total_supply, 0.0) AS total_supply,
    coalesce(max_supply, 0.0) AS max_supply, ath, lu AS last_updated, ingestion_ts, ingestion_date,
    source,
    round(current_price / nullif(ath, 0) * 1e2, 2) AS price_vs_ath_pct,
    round(cast(total_volume AS double) / nullif(market_cap, 0), 4) AS volume_to_market_cap_ratio,
    round(market_cap / nullif(cast(sum(market_cap) OVER (PARTITION BY ingestion_date) AS double), 0) * 1e2, 4)
      AS market_dominance_pct,
    CASE WHEN market_cap >= 10000000000 THEN 'Large Cap'
         WHEN market_cap >= 1000000000 THEN 'Mid Cap'
         WHEN market_cap >= 100000000 THEN 'Small Cap'
         ELSE 'Micro Cap' END AS market_cap_category
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, ingestion_date
      ORDER BY ingestion_ts DESC, lu DESC NULLS LAST,
        symbol DESC NULLS LAST,
        name DESC NULLS LAST,
        current_price DESC NULLS LAST,
        market_cap DESC NULLS LAST,
        market_cap_rank DESC NULLS LAST,
        total_volume DESC NULLS LAST,
        high_24h DESC NULLS LAST,
        low_24h DESC NULLS LAST,
        price_change_24h DESC NULLS LAST,
        price_change_percentage_24h DESC NULLS LAST,
        price_change_percentage_7d_in_currency DESC NULLS LAST,
        price_change_percentage_30d_in_currency DESC NULLS LAST,
        circulating_supply DESC NULLS LAST,
        total_supply DESC NULLS LAST,
        max_supply DESC NULLS LAST,
        ath DESC NULLS LAST,
        source DESC NULLS LAST) AS rn
    FROM (
      SELECT *, CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                     THEN try_cast(last_updated AS timestamptz) END AS lu
      FROM raw_quotes
    ) parsed
  ) ranked
  WHERE rn = 1
)
