-- uses: star_tables
SELECT d.year, d.month,
  CAST(sum(f.market_cap) FILTER (WHERE c.market_cap_category = 'Large Cap') AS DOUBLE)
    / nullif(CAST(sum(f.market_cap) AS DOUBLE), 0) * 1e2 AS large_cap_dominance_pct
FROM fact_prices f JOIN dim_date d ON f.date_id = d.date_id LEFT JOIN dim_coin c ON f.coin_id = c.coin_id
GROUP BY d.year, d.month
