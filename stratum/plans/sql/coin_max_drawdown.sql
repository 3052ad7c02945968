-- uses: cleaned_quotes
WITH days AS (
  SELECT id, ingestion_date,
    max(current_price) OVER (PARTITION BY id ORDER BY ingestion_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_price,
    current_price
  FROM cleaned_quotes WHERE current_price IS NOT NULL
),
dd AS (
  SELECT id, ingestion_date, peak_price,
    CASE WHEN peak_price <> 0 THEN (current_price - peak_price) / peak_price * 1e2 END AS drawdown_pct
  FROM days
)
SELECT id,
  arg_min(drawdown_pct, (drawdown_pct, ingestion_date)) AS max_drawdown_pct,
  arg_min(ingestion_date, (drawdown_pct, ingestion_date)) AS trough_date,
  arg_min(peak_price, (drawdown_pct, ingestion_date)) AS peak_price
FROM dd WHERE drawdown_pct IS NOT NULL GROUP BY id
