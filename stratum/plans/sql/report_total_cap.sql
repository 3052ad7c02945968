-- uses: star_tables
SELECT CAST(sum(market_cap) AS DECIMAL(38,0)) AS total_market_cap FROM fact_prices
