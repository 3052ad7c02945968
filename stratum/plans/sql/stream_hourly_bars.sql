SELECT id, date_trunc('hour', ingestion_ts) AS hour_start,
  arg_min(current_price, (ingestion_ts, current_price)) AS open, max(current_price) AS high,
  min(current_price) AS low, arg_max(current_price, (ingestion_ts, current_price)) AS close, count(*) AS quotes
FROM (SELECT DISTINCT * FROM raw_quotes) WHERE current_price IS NOT NULL
GROUP BY id, date_trunc('hour', ingestion_ts)
