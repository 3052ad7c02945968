-- uses: cleaned_quotes
WITH baselines AS (
  SELECT a.id, a.ingestion_date, a.total_volume, median(b.total_volume) AS median_volume, count(b.total_volume) AS observations
  FROM cleaned_quotes a JOIN cleaned_quotes b ON b.id = a.id AND b.ingestion_date BETWEEN a.ingestion_date - 30 AND a.ingestion_date - 1
  GROUP BY ALL
)
SELECT id, ingestion_date, total_volume, median_volume, total_volume / nullif(median_volume, 0) AS volume_ratio, observations
FROM baselines WHERE total_volume > 3 * median_volume
