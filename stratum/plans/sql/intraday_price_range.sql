WITH d AS (SELECT DISTINCT * FROM raw_quotes)
SELECT id, ingestion_date, count(*) AS quotes,
  arg_min(current_price, (ingestion_ts, current_price)) FILTER (WHERE current_price IS NOT NULL) AS open_price,
  max(current_price) AS high_price, min(current_price) AS low_price,
  arg_max(current_price, (ingestion_ts, current_price)) FILTER (WHERE current_price IS NOT NULL) AS close_price
FROM d GROUP BY id, ingestion_date
