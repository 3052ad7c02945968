-- uses: star_tables
SELECT c.market_cap_category, CAST(sum(f.market_cap) AS DECIMAL(38,0)) AS total_market_cap
FROM fact_prices f JOIN dim_coin c ON f.coin_id = c.coin_id
GROUP BY c.market_cap_category HAVING sum(f.market_cap) IS NOT NULL ORDER BY total_market_cap DESC
