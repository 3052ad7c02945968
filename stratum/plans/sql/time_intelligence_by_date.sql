-- uses: cleaned_quotes
WITH daily AS (
  SELECT ingestion_date, sum(total_volume) AS total_volume, sum(market_cap) AS total_market_cap FROM cleaned_quotes GROUP BY ALL
)
SELECT d.ingestion_date, d.total_volume,
  (SELECT sum(e.total_volume) FROM daily e WHERE e.ingestion_date BETWEEN date_trunc('month', d.ingestion_date) AND d.ingestion_date) AS volume_mtd,
  (SELECT sum(e.total_volume) FROM daily e WHERE e.ingestion_date BETWEEN date_trunc('year', d.ingestion_date) AND d.ingestion_date) AS volume_ytd,
  d.total_market_cap, a.total_market_cap AS cap_month_ago,
  (d.total_market_cap::double / nullif(a.total_market_cap, 0)::double - 1) * 100 AS cap_change_pct
FROM daily d LEFT JOIN daily a ON a.ingestion_date = (d.ingestion_date - INTERVAL 1 MONTH)::date
