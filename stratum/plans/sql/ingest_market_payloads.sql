-- uses: ingested_raw
SELECT * FROM raw_quotes
