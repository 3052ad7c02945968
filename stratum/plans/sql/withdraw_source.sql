-- uses: remaining_quotes,cleaned_quotes
SELECT id, ingestion_date, ingestion_ts, source, current_price, market_cap, market_dominance_pct, market_cap_category
FROM cleaned_quotes WHERE ingestion_date IN (SELECT ingestion_date FROM touched)
