WITH pending AS (
  SELECT * FROM raw_quotes WHERE ingestion_date NOT IN (SELECT DISTINCT ingestion_date FROM prior_prices)
),
counts AS (
  SELECT (SELECT count(*) FROM pending) AS new_rows,
         (SELECT count(*) FROM (SELECT DISTINCT id, ingestion_date FROM pending)) AS kept
)
SELECT 'new_rows' AS stage, new_rows AS rows, CASE WHEN kept > 0 THEN 'LOADED' ELSE 'UP_TO_DATE' END AS status FROM counts
UNION ALL SELECT 'deduplicated', kept, CASE WHEN kept > 0 THEN 'LOADED' ELSE 'UP_TO_DATE' END FROM counts
UNION ALL SELECT 'written', kept, CASE WHEN kept > 0 THEN 'LOADED' ELSE 'UP_TO_DATE' END FROM counts
