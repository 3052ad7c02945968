-- uses: cleaned_quotes
SELECT id, ingestion_date, avg(current_price) OVER w AS avg_price_7d, count(current_price) OVER w AS observations
FROM cleaned_quotes WINDOW w AS (PARTITION BY id ORDER BY ingestion_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
