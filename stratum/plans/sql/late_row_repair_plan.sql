WITH parsed AS (
  SELECT id, ingestion_date, ingestion_ts, market_cap,
    CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
         THEN try_cast(last_updated AS timestamptz) END AS lu
  FROM raw_quotes WHERE ingestion_date IN (SELECT ingestion_date FROM prior_prices)
),
competing AS (
  SELECT id, ingestion_date, ingestion_ts, lu, market_cap, 0 AS stored FROM parsed
  UNION ALL
  SELECT id, ingestion_date, ingestion_ts, last_updated, market_cap, 1 FROM prior_prices
),
winners AS (
  SELECT *, max(1 - stored) OVER (PARTITION BY ingestion_date) AS date_changes,
    market_cap / nullif(cast(sum(market_cap) OVER (PARTITION BY ingestion_date) AS double), 0) * 1e2 AS share
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id, ingestion_date
      ORDER BY ingestion_ts DESC, lu DESC NULLS LAST, stored DESC, market_cap DESC NULLS LAST) AS place
    FROM competing
  ) WHERE place = 1
),
compared AS (
  SELECT w.id, w.ingestion_date,
    CASE WHEN p.id IS NULL THEN 'insert' WHEN w.stored = 0 THEN 'replace'
         WHEN w.date_changes = 1 AND round(w.share, 4) IS DISTINCT FROM p.market_dominance_pct THEN 'dominance' END AS change,
    p.ingestion_ts AS old_ingestion_ts, w.ingestion_ts AS new_ingestion_ts, p.market_cap AS old_market_cap,
    w.market_cap AS new_market_cap, p.market_dominance_pct AS old_dominance_pct, round(w.share, 4) AS new_dominance_pct
  FROM winners w LEFT JOIN prior_prices p ON p.id = w.id AND p.ingestion_date = w.ingestion_date
)
SELECT * FROM compared WHERE change IS NOT NULL
