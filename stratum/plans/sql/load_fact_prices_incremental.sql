-- uses: cleaned_quotes
SELECT id AS coin_id,
  CAST(year(ingestion_date) * 10000 + month(ingestion_date) * 100 + day(ingestion_date) AS INTEGER) AS date_id,
  ingestion_date, current_price, market_cap, total_volume, price_vs_ath_pct, market_dominance_pct
FROM cleaned_quotes
WHERE ingestion_date NOT IN (SELECT DISTINCT ingestion_date FROM prior_prices)
