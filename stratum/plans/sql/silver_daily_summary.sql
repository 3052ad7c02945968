-- uses: cleaned_quotes
SELECT ingestion_date, count(*) AS total_coins,
  round(CAST(sum(market_cap) AS DOUBLE) / 1e9, 2) AS total_market_cap_usd_bn,
  round(avg(price_vs_ath_pct), 2) AS avg_price_vs_ath_pct,
  count(DISTINCT market_cap_category) AS cap_categories
FROM cleaned_quotes GROUP BY ingestion_date ORDER BY ingestion_date DESC
