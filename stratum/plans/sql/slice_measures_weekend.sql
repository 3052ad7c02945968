-- uses: star_tables
WITH rows AS (
  SELECT f.*, d.is_weekend, c.market_cap_category
  FROM fact_prices f JOIN dim_date d ON f.date_id = d.date_id LEFT JOIN dim_coin c ON f.coin_id = c.coin_id
  WHERE d.year = 2025
),
large AS (SELECT is_weekend, sum(market_cap) AS l FROM rows WHERE market_cap_category = 'Large Cap' GROUP BY is_weekend),
g AS (
  SELECT r.is_weekend, r.market_cap_category, CAST(sum(r.market_cap) AS DECIMAL(38,0)) AS total_market_cap,
    avg(r.price_vs_ath_pct) AS avg_price_vs_ath_pct, avg(r.price_change_pct_7d) AS avg_price_change_7d,
    CAST(any_value(large.l) AS DOUBLE) / nullif(CAST(sum(r.market_cap) AS DOUBLE), 0) * 1e2 AS large_cap_dominance_pct
  FROM rows r LEFT JOIN large ON r.is_weekend IS NOT DISTINCT FROM large.is_weekend
  GROUP BY r.is_weekend, r.market_cap_category
)
SELECT * FROM g WHERE total_market_cap IS NOT NULL OR avg_price_vs_ath_pct IS NOT NULL
  OR avg_price_change_7d IS NOT NULL OR large_cap_dominance_pct IS NOT NULL
