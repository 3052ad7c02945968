-- uses: star_tables
SELECT c.name, avg(f.price_vs_ath_pct) AS avg_price_vs_ath_pct
FROM fact_prices f JOIN dim_coin c ON f.coin_id = c.coin_id
GROUP BY c.name HAVING avg(f.price_vs_ath_pct) IS NOT NULL ORDER BY avg_price_vs_ath_pct DESC
