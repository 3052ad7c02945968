-- uses: cleaned_quotes
SELECT id, ingestion_date, CAST(NULL AS VARCHAR) AS load_run FROM prior_prices
UNION ALL
SELECT id, ingestion_date, 'run-2' AS load_run FROM cleaned_quotes
WHERE ingestion_date NOT IN (SELECT DISTINCT ingestion_date FROM prior_prices)
