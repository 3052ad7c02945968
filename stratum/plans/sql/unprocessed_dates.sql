SELECT ingestion_date, count(*) AS raw_rows FROM raw_quotes
WHERE ingestion_date NOT IN (SELECT DISTINCT ingestion_date FROM prior_prices)
GROUP BY ingestion_date ORDER BY ingestion_date
