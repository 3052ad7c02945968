SELECT ingestion_date, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'symbol' AS column_name, count(*) AS rows, count(*) FILTER (WHERE symbol IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'current_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE current_price IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'market_cap' AS column_name, count(*) AS rows, count(*) FILTER (WHERE market_cap IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'market_cap_rank' AS column_name, count(*) AS rows, count(*) FILTER (WHERE market_cap_rank IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'total_volume' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_volume IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'high_24h' AS column_name, count(*) AS rows, count(*) FILTER (WHERE high_24h IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'low_24h' AS column_name, count(*) AS rows, count(*) FILTER (WHERE low_24h IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'price_change_24h' AS column_name, count(*) AS rows, count(*) FILTER (WHERE price_change_24h IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'price_change_percentage_24h' AS column_name, count(*) AS rows, count(*) FILTER (WHERE price_change_percentage_24h IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'price_change_percentage_7d_in_currency' AS column_name, count(*) AS rows, count(*) FILTER (WHERE price_change_percentage_7d_in_currency IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'price_change_percentage_30d_in_currency' AS column_name, count(*) AS rows, count(*) FILTER (WHERE price_change_percentage_30d_in_currency IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'circulating_supply' AS column_name, count(*) AS rows, count(*) FILTER (WHERE circulating_supply IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'total_supply' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_supply IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'max_supply' AS column_name, count(*) AS rows, count(*) FILTER (WHERE max_supply IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'ath' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ath IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
UNION ALL
SELECT ingestion_date, 'last_updated' AS column_name, count(*) AS rows, count(*) FILTER (WHERE last_updated IS NULL) AS nulls FROM raw_quotes GROUP BY ingestion_date
