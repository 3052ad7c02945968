-- uses: payload_tables
WITH runs AS (SELECT source, batch_date, min(fetched_at) AS run FROM pages WHERE valid GROUP BY 1, 2)
SELECT o.el ->> '$.id' AS id, o.fetched_at AS ingestion_ts, r.batch_date AS ingestion_date, o.source,
  TRY_CAST(round_even(TRY_CAST(trim(o.el ->> '$.market_cap') AS DECIMAL(38,18)), 0) AS BIGINT) AS market_cap,
  TRY_CAST(round_even(TRY_CAST(trim(o.el ->> '$.fully_diluted_valuation') AS DECIMAL(38,18)), 0) AS BIGINT) AS fully_diluted_valuation,
  o.el ->> '$.ath_date' AS ath_date
FROM objects o JOIN pages p ON o.payload_id = p.payload_id AND p.valid
JOIN runs r ON r.source = p.source AND r.batch_date = p.batch_date AND r.run = p.fetched_at
