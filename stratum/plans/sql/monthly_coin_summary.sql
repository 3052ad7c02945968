-- uses: cleaned_quotes
SELECT id, CAST(year(ingestion_date) AS INTEGER) AS year, CAST(month(ingestion_date) AS INTEGER) AS month,
  arg_min(current_price, ingestion_date) FILTER (WHERE current_price IS NOT NULL) AS first_price,
  arg_max(current_price, ingestion_date) FILTER (WHERE current_price IS NOT NULL) AS last_price,
  max(high_24h) AS max_high, min(low_24h) AS min_low, avg(market_cap) AS avg_market_cap, count(*) AS days_observed
FROM cleaned_quotes GROUP BY 1, 2, 3
