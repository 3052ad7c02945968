-- uses: payload_tables
WITH valid AS (SELECT *, CAST(fetched_at AS DATE) AS batch_date FROM checks WHERE reason IS NULL),
runs AS (SELECT source, batch_date, arg_min(fetched_at, (landed_at, payload_id)) AS run FROM valid GROUP BY 1, 2),
taken AS (
  SELECT payload_id FROM (
    SELECT v.payload_id, row_number() OVER (PARTITION BY v.source, v.fetched_at, v.page ORDER BY v.landed_at, v.payload_id) AS rn
    FROM valid v JOIN runs r ON v.source = r.source AND v.batch_date = r.batch_date AND v.fetched_at = r.run
  ) WHERE rn = 1
)
SELECT id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_percentage_24h, price_change_percentage_7d_in_currency, price_change_percentage_30d_in_currency, circulating_supply, total_supply, max_supply, ath, last_updated, fetched_at AS ingestion_ts, CAST(fetched_at AS DATE) AS ingestion_date, source
FROM typed WHERE payload_id IN (SELECT payload_id FROM taken)
