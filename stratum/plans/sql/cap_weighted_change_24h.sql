-- uses: cleaned_quotes
SELECT ingestion_date,
  sum(CAST(market_cap AS DOUBLE) * price_change_percentage_24h) / sum(CAST(market_cap AS DOUBLE)) AS weighted_change_pct,
  avg(price_change_percentage_24h) AS plain_avg_change_pct, count(*) AS coins
FROM cleaned_quotes WHERE market_cap > 0 AND price_change_percentage_24h IS NOT NULL GROUP BY ingestion_date
