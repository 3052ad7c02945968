-- uses: cleaned_quotes
SELECT ingestion_date, count(*) AS coins, CAST(sum(market_cap) AS DECIMAL(38,0)) AS total_market_cap
FROM cleaned_quotes GROUP BY ingestion_date
