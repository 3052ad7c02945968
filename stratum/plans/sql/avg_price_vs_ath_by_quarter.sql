-- uses: star_tables
SELECT d.year, d.quarter, avg(f.price_vs_ath_pct) AS avg_price_vs_ath_pct
FROM fact_prices f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year, d.quarter HAVING avg(f.price_vs_ath_pct) IS NOT NULL
