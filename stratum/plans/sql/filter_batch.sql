SELECT id, ingestion_ts, ingestion_date, market_cap, current_price, source FROM raw_quotes
WHERE ingestion_date = DATE '2025-01-15'
