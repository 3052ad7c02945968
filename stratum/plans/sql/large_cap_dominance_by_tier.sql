-- uses: star_tables
WITH l AS (
  SELECT sum(f.market_cap) AS large FROM fact_prices f JOIN dim_coin c ON f.coin_id = c.coin_id
  WHERE c.market_cap_category = 'Large Cap'
)
SELECT c.market_cap_category,
  CAST((SELECT large FROM l) AS DOUBLE) / nullif(CAST(sum(f.market_cap) AS DOUBLE), 0) * 1e2 AS large_cap_dominance_pct
FROM fact_prices f JOIN dim_coin c ON f.coin_id = c.coin_id GROUP BY c.market_cap_category
