-- uses: star_tables
SELECT c.market_cap_category, CAST(sum(f.total_volume) AS DECIMAL(38,0)) AS total_volume_24h
FROM fact_prices f JOIN dim_coin c ON f.coin_id = c.coin_id
GROUP BY c.market_cap_category HAVING sum(f.total_volume) IS NOT NULL
