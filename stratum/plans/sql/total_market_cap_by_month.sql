-- uses: star_tables
SELECT d.year, d.month, CAST(sum(f.market_cap) AS DECIMAL(38,0)) AS total_market_cap
FROM fact_prices f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year, d.month HAVING sum(f.market_cap) IS NOT NULL
