-- uses: star_tables
SELECT ingestion_date, sum(current_price) AS current_price,
  CAST(sum(market_cap) AS DECIMAL(38,0)) AS market_cap, CAST(sum(total_volume) AS DECIMAL(38,0)) AS total_volume,
  sum(high_24h) AS high_24h, sum(low_24h) AS low_24h, sum(price_change_24h) AS price_change_24h,
  sum(price_change_percentage_24h) AS price_change_percentage_24h, sum(price_change_pct_7d) AS price_change_pct_7d,
  sum(price_change_pct_30d) AS price_change_pct_30d, sum(price_vs_ath_pct) AS price_vs_ath_pct,
  sum(volume_to_market_cap_ratio) AS volume_to_market_cap_ratio, sum(market_dominance_pct) AS market_dominance_pct
FROM fact_prices GROUP BY ingestion_date
