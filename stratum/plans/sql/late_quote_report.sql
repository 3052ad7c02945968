WITH stored AS (SELECT ingestion_date, count(*) AS stored_coins FROM prior_prices GROUP BY 1),
raw AS (SELECT DISTINCT id, ingestion_date FROM raw_quotes),
flags AS (
  SELECT r.ingestion_date, r.id, EXISTS (SELECT 1 FROM prior_prices p WHERE p.id = r.id AND p.ingestion_date = r.ingestion_date) AS kept
  FROM raw r
)
SELECT s.ingestion_date, s.stored_coins,
  CAST(coalesce((SELECT count(*) FROM flags f WHERE f.ingestion_date = s.ingestion_date), 0) AS BIGINT) AS raw_coins,
  CAST(coalesce((SELECT count(*) FROM flags f WHERE f.ingestion_date = s.ingestion_date AND NOT f.kept), 0) AS BIGINT) AS late_coins
FROM stored s
