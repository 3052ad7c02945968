-- uses: ingested_raw, star_tables
SELECT 'raw' AS table_name, (SELECT count(*) FROM raw_quotes) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM cleaned_quotes)
UNION ALL SELECT 'dim_coin', (SELECT count(*) FROM dim_coin)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'fact_prices', (SELECT count(*) FROM fact_prices)
