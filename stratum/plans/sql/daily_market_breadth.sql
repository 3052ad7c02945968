-- uses: cleaned_quotes
SELECT ingestion_date,
  count(*) FILTER (WHERE price_change_percentage_24h > 0) AS gainers,
  count(*) FILTER (WHERE price_change_percentage_24h < 0) AS losers,
  count(*) FILTER (WHERE price_change_percentage_24h = 0) AS unchanged,
  count(*) FILTER (WHERE price_change_percentage_24h IS NULL) AS unknown
FROM cleaned_quotes GROUP BY ingestion_date
