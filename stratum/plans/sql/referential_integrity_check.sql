WITH fact AS (
  SELECT id AS coin_id,
    CAST(year(ingestion_date) * 10000 + month(ingestion_date) * 100 + day(ingestion_date) AS INTEGER) AS date_id
  FROM prior_prices
),
coins AS (SELECT DISTINCT id FROM prior_prices WHERE ingestion_date < DATE '2024-12-13')
SELECT coin_id, date_id, 'coin' AS missing FROM fact WHERE coin_id NOT IN (SELECT id FROM coins)
