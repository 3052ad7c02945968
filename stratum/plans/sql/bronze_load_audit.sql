SELECT ingestion_date, count(*) AS total_records FROM raw_quotes
GROUP BY ingestion_date ORDER BY ingestion_date DESC
