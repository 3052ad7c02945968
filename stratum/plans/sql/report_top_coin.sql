-- uses: star_tables
WITH per_name AS (
  SELECT c.name, sum(f.market_cap) AS total FROM fact_prices f JOIN dim_coin c ON f.coin_id = c.coin_id
  WHERE c.name IS NOT NULL GROUP BY c.name HAVING sum(f.market_cap) IS NOT NULL
),
best AS (SELECT name, total FROM per_name ORDER BY total DESC, name ASC LIMIT 1)
SELECT (SELECT name FROM best) AS top_coin, CAST((SELECT total FROM best) AS DECIMAL(38,0)) AS total_market_cap
