-- uses: cleaned_quotes
WITH days AS (
  SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS prev_obs
  FROM (SELECT DISTINCT ingestion_date FROM cleaned_quotes)
),
keys AS (SELECT DISTINCT id, ingestion_date FROM cleaned_quotes)
SELECT d.ingestion_date, k.id, 'entered' AS event FROM days d JOIN keys k ON k.ingestion_date = d.ingestion_date
WHERE d.prev_obs IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keys p WHERE p.id = k.id AND p.ingestion_date = d.prev_obs)
UNION ALL
SELECT d.ingestion_date, k.id, 'left' FROM days d JOIN keys k ON k.ingestion_date = d.prev_obs
WHERE NOT EXISTS (SELECT 1 FROM keys c WHERE c.id = k.id AND c.ingestion_date = d.ingestion_date)
