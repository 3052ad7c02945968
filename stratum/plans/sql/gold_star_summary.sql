-- uses: star_tables
SELECT f.ingestion_date, d.year, d.month_name, count(DISTINCT f.coin_id) AS total_coins,
  round(CAST(sum(f.market_cap) AS DOUBLE) / 1e9, 2) AS market_cap_usd_bn,
  round(avg(f.price_vs_ath_pct), 2) AS avg_vs_ath_pct,
  round(avg(f.market_dominance_pct), 4) AS avg_dominance_pct
FROM fact_prices f JOIN dim_coin c ON f.coin_id = c.coin_id JOIN dim_date d ON f.date_id = d.date_id
GROUP BY f.ingestion_date, d.year, d.month_name ORDER BY f.ingestion_date DESC
