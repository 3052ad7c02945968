-- The raw rows a batch load takes from the landed payloads, under the raw table's name.
raw_quotes AS (
  WITH chosen AS (
  SELECT v.payload_id FROM pages v
  JOIN (SELECT source, batch_date, min(fetched_at) AS run FROM pages WHERE valid GROUP BY 1, 2) r
    ON v.source = r.source AND v.batch_date = r.batch_date AND v.fetched_at = r.run
  WHERE v.valid
)
SELECT id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_percentage_24h, price_change_percentage_7d_in_currency, price_change_percentage_30d_in_currency, circulating_supply, total_supply, max_supply, ath, last_updated, fetched_at AS ingestion_ts, CAST(fetched_at AS DATE) AS ingestion_date, source
FROM typed WHERE payload_id IN (SELECT payload_id FROM chosen)
)
