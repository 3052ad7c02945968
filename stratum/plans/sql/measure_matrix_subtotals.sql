-- uses: star_tables
WITH rows AS (
  SELECT d.year, d.month, c.market_cap_category AS tier, c.name, f.*
  FROM fact_prices f JOIN dim_date d USING (ingestion_date) JOIN dim_coin c USING (coin_id)
),
cells AS (
  SELECT DISTINCT p.year, p.month, t.tier
  FROM rows, LATERAL (VALUES (rows.year, rows.month), (rows.year, NULL), (NULL, NULL)) p(year, month),
    LATERAL (VALUES (rows.tier), (NULL)) t(tier)
),
members AS (
  SELECT c.year AS y, c.month AS m, c.tier AS t, r.* FROM cells c JOIN rows r
  ON (c.year IS NULL OR c.year = r.year) AND (c.month IS NULL OR c.month = r.month) AND (c.tier IS NULL OR c.tier = r.tier)
),
figures AS (
  SELECT y, m, t, sum(market_cap) AS total_market_cap, sum(total_volume) AS total_volume,
    avg(price_vs_ath_pct) AS avg_price_vs_ath_pct, avg(price_change_pct_7d) AS avg_price_change_7d,
    sum(market_cap) FILTER (WHERE tier = 'Large Cap') AS large
  FROM members GROUP BY y, m, t
),
names AS (
  SELECT y, m, t, name, row_number() OVER (PARTITION BY y, m, t ORDER BY sum(market_cap) DESC, name) AS place
  FROM members WHERE name IS NOT NULL GROUP BY y, m, t, name HAVING sum(market_cap) IS NOT NULL
)
SELECT f.y AS year, f.m AS month, f.t AS market_cap_category, f.total_market_cap, f.total_volume, f.avg_price_vs_ath_pct,
  f.avg_price_change_7d, n.name AS top_coin,
  100 * CAST(p.large AS DOUBLE) / nullif(CAST(f.total_market_cap AS DOUBLE), 0) AS large_cap_dominance_pct
FROM figures f
JOIN figures p ON p.y IS NOT DISTINCT FROM f.y AND p.m IS NOT DISTINCT FROM f.m AND p.t IS NULL
LEFT JOIN names n ON n.y IS NOT DISTINCT FROM f.y AND n.m IS NOT DISTINCT FROM f.m AND n.t IS NOT DISTINCT FROM f.t AND n.place = 1
