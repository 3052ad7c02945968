SELECT id, ingestion_ts, market_cap,
  CASE WHEN market_cap >= 10000000000 THEN 'Large Cap' WHEN market_cap >= 1000000000 THEN 'Mid Cap'
       WHEN market_cap >= 100000000 THEN 'Small Cap' ELSE 'Micro Cap' END AS market_cap_category,
  round(CAST(market_cap AS DOUBLE) / 1e9, 2) AS market_cap_usd_bn
FROM raw_quotes
