-- uses: cleaned_quotes
SELECT id, ingestion_date,
  CASE WHEN count(price_change_percentage_24h) OVER w >= 2 THEN stddev_samp(price_change_percentage_24h) OVER w END AS volatility_30d,
  count(price_change_percentage_24h) OVER w AS observations
FROM cleaned_quotes WINDOW w AS (PARTITION BY id ORDER BY ingestion_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
