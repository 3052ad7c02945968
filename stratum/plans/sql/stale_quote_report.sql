SELECT id, ingestion_ts, lu AS last_updated,
  (epoch_us(ingestion_ts) - epoch_us(lu)) / 3.6e9 AS staleness_hours
FROM (SELECT *, CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                     THEN try_cast(last_updated AS timestamptz) END AS lu FROM raw_quotes)
WHERE (epoch_us(ingestion_ts) - epoch_us(lu)) / 3.6e9 > 24
