-- uses: cleaned_quotes
SELECT ingestion_date, sum(market_dominance_pct) AS dominance_sum, count(*) AS coins,
  count(*) FILTER (WHERE market_dominance_pct IS NULL) AS coins_without_share
FROM cleaned_quotes GROUP BY ingestion_date
