-- uses: star_tables
WITH assigned AS (
  SELECT year(q.ingestion_date) AS year, month(q.ingestion_date) AS month, q.id, q.market_cap,
    q.market_cap_category AS tier_then, d.market_cap_category AS tier_now
  FROM cleaned_quotes q JOIN dim_coin d ON d.coin_id = q.id
),
cells AS (
  SELECT year, month, tier_then AS tier FROM assigned UNION SELECT year, month, tier_now FROM assigned
)
SELECT CAST(c.year AS INTEGER) AS year, CAST(c.month AS INTEGER) AS month, c.tier AS market_cap_category,
  sum(market_cap) FILTER (WHERE tier_then = c.tier) AS cap_at_the_time,
  sum(market_cap) FILTER (WHERE tier_now = c.tier) AS cap_by_current_tier,
  count(DISTINCT id) FILTER (WHERE tier_then = c.tier) AS coins_at_the_time,
  count(DISTINCT id) FILTER (WHERE tier_now = c.tier) AS coins_by_current_tier
FROM cells c JOIN assigned a ON a.year = c.year AND a.month = c.month AND c.tier IN (a.tier_then, a.tier_now)
GROUP BY c.year, c.month, c.tier
