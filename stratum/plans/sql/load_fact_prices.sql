-- uses: star_tables
SELECT * FROM fact_prices
