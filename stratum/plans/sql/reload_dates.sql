-- uses: cleaned_quotes
SELECT id, ingestion_date, current_price, market_cap, market_dominance_pct, market_cap_category, ingestion_ts
FROM prior_prices WHERE ingestion_date <> DATE '2024-12-13'
UNION ALL
SELECT id, ingestion_date, current_price, market_cap, market_dominance_pct, market_cap_category, ingestion_ts
FROM cleaned_quotes WHERE ingestion_date = DATE '2024-12-13'
