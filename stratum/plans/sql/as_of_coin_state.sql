-- uses: cleaned_quotes
SELECT id AS coin_id, symbol, name, market_cap_rank AS current_rank, market_cap_category, ath,
  circulating_supply, max_supply, total_supply, ingestion_date AS as_of_source_date
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_date DESC) AS rn
      FROM cleaned_quotes WHERE ingestion_date <= DATE '2025-01-01')
WHERE rn = 1
