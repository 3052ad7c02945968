WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                 THEN try_cast(last_updated AS timestamptz) END AS lu FROM raw_quotes
)
SELECT id, ingestion_ts, 'missing_price' AS rule FROM r WHERE current_price IS NULL
UNION ALL SELECT id, ingestion_ts, 'negative_value' FROM r
  WHERE coalesce(current_price < 0, false) OR coalesce(market_cap < 0, false)
     OR coalesce(total_volume < 0, false) OR coalesce(circulating_supply < 0, false)
UNION ALL SELECT id, ingestion_ts, 'low_above_high' FROM r WHERE low_24h > high_24h
UNION ALL SELECT id, ingestion_ts, 'zero_cap' FROM r WHERE market_cap = 0
UNION ALL SELECT id, ingestion_ts, 'zero_ath' FROM r WHERE ath = 0
UNION ALL SELECT id, ingestion_ts, 'bad_timestamp' FROM r WHERE lu IS NULL
