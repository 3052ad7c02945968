-- uses: star_tables
WITH per_name AS (
  SELECT d.year, d.month, c.name, sum(f.market_cap) AS total
  FROM fact_prices f JOIN dim_coin c ON f.coin_id = c.coin_id JOIN dim_date d ON f.date_id = d.date_id
  WHERE c.name IS NOT NULL GROUP BY d.year, d.month, c.name HAVING sum(f.market_cap) IS NOT NULL
)
SELECT year, month, name AS top_coin, CAST(total AS DECIMAL(38,0)) AS total_market_cap
FROM (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total DESC, name ASC) AS rn FROM per_name)
WHERE rn = 1
