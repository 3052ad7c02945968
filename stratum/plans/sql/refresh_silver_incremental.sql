-- uses: cleaned_quotes
SELECT * FROM cleaned_quotes
WHERE ingestion_date NOT IN (SELECT DISTINCT ingestion_date FROM prior_prices)
