-- uses: cleaned_quotes
WITH rows AS (
  SELECT id, ingestion_date, symbol, name, market_cap_rank, market_cap_category, ath, circulating_supply,
    max_supply, total_supply FROM prior_prices
  UNION ALL
  SELECT id, ingestion_date, symbol, name, market_cap_rank, market_cap_category, ath, circulating_supply,
    max_supply, total_supply FROM cleaned_quotes
  WHERE ingestion_date NOT IN (SELECT DISTINCT ingestion_date FROM prior_prices)
)
SELECT id AS coin_id, symbol, name, market_cap_rank AS current_rank, market_cap_category, ath,
  circulating_supply, max_supply, total_supply
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_date DESC) AS rn FROM rows)
WHERE rn = 1
