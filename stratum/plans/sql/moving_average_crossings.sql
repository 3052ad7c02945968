-- uses: star_tables
SELECT t.coin_id, c.name, c.market_cap_category, t.ingestion_date, CASE WHEN gap_pct > 0 THEN 'up' ELSE 'down' END AS direction,
  gap_pct, current_price
FROM (
  SELECT *, lag(gap_pct > 0) OVER (PARTITION BY coin_id ORDER BY ingestion_date) AS before
  FROM (
    SELECT coin_id, ingestion_date, current_price, round(100 * (week / nullif(month, 0) - 1), 4) AS gap_pct
    FROM (
      SELECT coin_id, ingestion_date, current_price, min(ingestion_date) OVER (PARTITION BY coin_id) AS first_date,
        avg(current_price) OVER (PARTITION BY coin_id ORDER BY ingestion_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS week,
        avg(current_price) OVER (PARTITION BY coin_id ORDER BY ingestion_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS month
      FROM fact_prices
    ) WHERE ingestion_date - first_date >= 29
  ) WHERE gap_pct IS NOT NULL
) t JOIN dim_coin c ON c.coin_id = t.coin_id
WHERE (gap_pct > 0) <> before
