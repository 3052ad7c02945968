SELECT id, ingestion_date, count(*) AS raw_rows,
  count(DISTINCT (id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h,
    price_change_24h, price_change_percentage_24h, price_change_percentage_7d_in_currency,
    price_change_percentage_30d_in_currency, circulating_supply, total_supply, max_supply, ath, last_updated,
    ingestion_ts, ingestion_date, source)) AS distinct_rows,
  count(DISTINCT ingestion_ts) AS distinct_loads, count(DISTINCT current_price) AS distinct_prices
FROM raw_quotes GROUP BY id, ingestion_date HAVING count(*) >= 2
