WITH prices AS (
  SELECT id, ingestion_ts, min(current_price) AS price FROM raw_quotes
  WHERE current_price > 0 AND isfinite(current_price) GROUP BY ALL
),
compared AS (
  SELECT *, lag(ingestion_ts) OVER w AS previous_ts, lag(price) OVER w AS previous_price
  FROM prices WINDOW w AS (PARTITION BY id ORDER BY ingestion_ts)
)
SELECT *, (price / previous_price - 1) * 100 AS change_pct FROM compared
WHERE previous_ts >= ingestion_ts - INTERVAL 24 HOUR AND abs((price / previous_price - 1) * 100) >= 5
