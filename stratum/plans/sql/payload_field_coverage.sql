-- uses: payload_tables
SELECT a.payload_id, 'id' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.id')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.id') AND json_type(o.el, '$.id') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.id') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'symbol' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.symbol')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.symbol') AND json_type(o.el, '$.symbol') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.symbol') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'name' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.name')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.name') AND json_type(o.el, '$.name') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.name') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'current_price' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.current_price')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.current_price') AND json_type(o.el, '$.current_price') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.current_price') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'market_cap' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.market_cap')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.market_cap') AND json_type(o.el, '$.market_cap') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.market_cap') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'market_cap_rank' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.market_cap_rank')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.market_cap_rank') AND json_type(o.el, '$.market_cap_rank') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.market_cap_rank') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'total_volume' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.total_volume')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.total_volume') AND json_type(o.el, '$.total_volume') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.total_volume') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'high_24h' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.high_24h')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.high_24h') AND json_type(o.el, '$.high_24h') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.high_24h') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'low_24h' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.low_24h')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.low_24h') AND json_type(o.el, '$.low_24h') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.low_24h') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'price_change_24h' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.price_change_24h')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.price_change_24h') AND json_type(o.el, '$.price_change_24h') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.price_change_24h') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'price_change_percentage_24h' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.price_change_percentage_24h')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.price_change_percentage_24h') AND json_type(o.el, '$.price_change_percentage_24h') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.price_change_percentage_24h') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'price_change_percentage_7d_in_currency' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.price_change_percentage_7d_in_currency')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.price_change_percentage_7d_in_currency') AND json_type(o.el, '$.price_change_percentage_7d_in_currency') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.price_change_percentage_7d_in_currency') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'price_change_percentage_30d_in_currency' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.price_change_percentage_30d_in_currency')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.price_change_percentage_30d_in_currency') AND json_type(o.el, '$.price_change_percentage_30d_in_currency') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.price_change_percentage_30d_in_currency') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'circulating_supply' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.circulating_supply')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.circulating_supply') AND json_type(o.el, '$.circulating_supply') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.circulating_supply') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'total_supply' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.total_supply')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.total_supply') AND json_type(o.el, '$.total_supply') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.total_supply') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'max_supply' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.max_supply')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.max_supply') AND json_type(o.el, '$.max_supply') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.max_supply') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'ath' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.ath')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.ath') AND json_type(o.el, '$.ath') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.ath') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
UNION ALL
SELECT a.payload_id, 'last_updated' AS field, count(o.el) AS objects,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.last_updated')) AS present,
  count(o.el) FILTER (WHERE json_exists(o.el, '$.last_updated') AND json_type(o.el, '$.last_updated') <> 'NULL') AS non_null,
  count(o.el) FILTER (WHERE json_type(o.el, '$.last_updated') = 'VARCHAR') AS as_text
FROM arrays a LEFT JOIN objects o USING (payload_id) GROUP BY a.payload_id
