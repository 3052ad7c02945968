-- Landed payloads read with DuckDB's JSON functions: parse flags, array elements, object fields.
parsed AS (
  SELECT payload_id, source, page, fetched_at, landed_at, http_status, body,
    json_valid(body) AS is_json,
    CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array
  FROM market_payloads
),
arrays AS (SELECT * FROM parsed WHERE is_array),
elements AS (
  SELECT a.payload_id, a.source, a.page, a.fetched_at, CAST(r.i AS INTEGER) AS position,
    json_extract(a.body, '$[' || r.i || ']') AS el
  FROM arrays a, LATERAL range(0, CAST(json_array_length(a.body) AS BIGINT)) r(i)
),
objects AS (SELECT * FROM elements WHERE json_type(el) = 'OBJECT'),
typed AS (
  SELECT payload_id, position, source, page, fetched_at,
    el ->> '$.id' AS id,
    el ->> '$.symbol' AS symbol,
    el ->> '$.name' AS name,
    CASE WHEN json_type(el, '$.current_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(el ->> '$.current_price' AS DOUBLE) END AS current_price,
    TRY_CAST(round_even(TRY_CAST(trim(el ->> '$.market_cap') AS DECIMAL(38,18)), 0) AS BIGINT) AS market_cap,
    TRY_CAST(round_even(TRY_CAST(trim(el ->> '$.market_cap_rank') AS DECIMAL(38,18)), 0) AS INTEGER) AS market_cap_rank,
    TRY_CAST(round_even(TRY_CAST(trim(el ->> '$.total_volume') AS DECIMAL(38,18)), 0) AS BIGINT) AS total_volume,
    CASE WHEN json_type(el, '$.high_24h') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(el ->> '$.high_24h' AS DOUBLE) END AS high_24h,
    CASE WHEN json_type(el, '$.low_24h') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(el ->> '$.low_24h' AS DOUBLE) END AS low_24h,
    CASE WHEN json_type(el, '$.price_change_24h') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(el ->> '$.price_change_24h' AS DOUBLE) END AS price_change_24h,
    CASE WHEN json_type(el, '$.price_change_percentage_24h') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(el ->> '$.price_change_percentage_24h' AS DOUBLE) END AS price_change_percentage_24h,
    CASE WHEN json_type(el, '$.price_change_percentage_7d_in_currency') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(el ->> '$.price_change_percentage_7d_in_currency' AS DOUBLE) END AS price_change_percentage_7d_in_currency,
    CASE WHEN json_type(el, '$.price_change_percentage_30d_in_currency') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(el ->> '$.price_change_percentage_30d_in_currency' AS DOUBLE) END AS price_change_percentage_30d_in_currency,
    CASE WHEN json_type(el, '$.circulating_supply') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(el ->> '$.circulating_supply' AS DOUBLE) END AS circulating_supply,
    CASE WHEN json_type(el, '$.total_supply') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(el ->> '$.total_supply' AS DOUBLE) END AS total_supply,
    CASE WHEN json_type(el, '$.max_supply') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(el ->> '$.max_supply' AS DOUBLE) END AS max_supply,
    CASE WHEN json_type(el, '$.ath') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(el ->> '$.ath' AS DOUBLE) END AS ath,
    el ->> '$.last_updated' AS last_updated
  FROM objects
),
flags AS (
  SELECT payload_id,
    max(CASE WHEN json_exists(el, '$.id') THEN 1 ELSE 0 END) AS has_id,
    max(CASE WHEN json_exists(el, '$.symbol') THEN 1 ELSE 0 END) AS has_symbol,
    max(CASE WHEN json_exists(el, '$.name') THEN 1 ELSE 0 END) AS has_name,
    max(CASE WHEN json_exists(el, '$.current_price') THEN 1 ELSE 0 END) AS has_current_price,
    max(CASE WHEN json_exists(el, '$.market_cap') THEN 1 ELSE 0 END) AS has_market_cap,
    max(CASE WHEN json_exists(el, '$.market_cap_rank') THEN 1 ELSE 0 END) AS has_market_cap_rank,
    max(CASE WHEN json_exists(el, '$.total_volume') THEN 1 ELSE 0 END) AS has_total_volume,
    max(CASE WHEN json_exists(el, '$.high_24h') THEN 1 ELSE 0 END) AS has_high_24h,
    max(CASE WHEN json_exists(el, '$.low_24h') THEN 1 ELSE 0 END) AS has_low_24h,
    max(CASE WHEN json_exists(el, '$.price_change_24h') THEN 1 ELSE 0 END) AS has_price_change_24h,
    max(CASE WHEN json_exists(el, '$.price_change_percentage_24h') THEN 1 ELSE 0 END) AS has_price_change_percentage_24h,
    max(CASE WHEN json_exists(el, '$.price_change_percentage_7d_in_currency') THEN 1 ELSE 0 END) AS has_price_change_percentage_7d_in_currency,
    max(CASE WHEN json_exists(el, '$.price_change_percentage_30d_in_currency') THEN 1 ELSE 0 END) AS has_price_change_percentage_30d_in_currency,
    max(CASE WHEN json_exists(el, '$.circulating_supply') THEN 1 ELSE 0 END) AS has_circulating_supply,
    max(CASE WHEN json_exists(el, '$.total_supply') THEN 1 ELSE 0 END) AS has_total_supply,
    max(CASE WHEN json_exists(el, '$.max_supply') THEN 1 ELSE 0 END) AS has_max_supply,
    max(CASE WHEN json_exists(el, '$.ath') THEN 1 ELSE 0 END) AS has_ath,
    max(CASE WHEN json_exists(el, '$.last_updated') THEN 1 ELSE 0 END) AS has_last_updated,
    max(CASE WHEN (json_type(el, '$.current_price') = 'VARCHAR' AND el ->> '$.current_price' <> 'NaN') OR (json_type(el, '$.high_24h') = 'VARCHAR' AND el ->> '$.high_24h' <> 'NaN') OR (json_type(el, '$.low_24h') = 'VARCHAR' AND el ->> '$.low_24h' <> 'NaN') OR (json_type(el, '$.price_change_24h') = 'VARCHAR' AND el ->> '$.price_change_24h' <> 'NaN') OR (json_type(el, '$.price_change_percentage_24h') = 'VARCHAR' AND el ->> '$.price_change_percentage_24h' <> 'NaN') OR (json_type(el, '$.price_change_percentage_7d_in_currency') = 'VARCHAR' AND el ->> '$.price_change_percentage_7d_in_currency' <> 'NaN') OR (json_type(el, '$.price_change_percentage_30d_in_currency') = 'VARCHAR' AND el ->> '$.price_change_percentage_30d_in_currency' <> 'NaN') OR (json_type(el, '$.circulating_supply') = 'VARCHAR' AND el ->> '$.circulating_supply' <> 'NaN') OR (json_type(el, '$.total_supply') = 'VARCHAR' AND el ->> '$.total_supply' <> 'NaN') OR (json_type(el, '$.max_supply') = 'VARCHAR' AND el ->> '$.max_supply' <> 'NaN') OR (json_type(el, '$.ath') = 'VARCHAR' AND el ->> '$.ath' <> 'NaN') THEN 1 ELSE 0 END) AS bad_double,
    count(*) AS objects
  FROM objects GROUP BY payload_id
),
missing AS (
  SELECT payload_id, list_filter([CASE WHEN has_id = 0 THEN 'id' END, CASE WHEN has_symbol = 0 THEN 'symbol' END, CASE WHEN has_name = 0 THEN 'name' END, CASE WHEN has_current_price = 0 THEN 'current_price' END, CASE WHEN has_market_cap = 0 THEN 'market_cap' END, CASE WHEN has_market_cap_rank = 0 THEN 'market_cap_rank' END, CASE WHEN has_total_volume = 0 THEN 'total_volume' END, CASE WHEN has_high_24h = 0 THEN 'high_24h' END, CASE WHEN has_low_24h = 0 THEN 'low_24h' END, CASE WHEN has_price_change_24h = 0 THEN 'price_change_24h' END, CASE WHEN has_price_change_percentage_24h = 0 THEN 'price_change_percentage_24h' END, CASE WHEN has_price_change_percentage_7d_in_currency = 0 THEN 'price_change_percentage_7d_in_currency' END, CASE WHEN has_price_change_percentage_30d_in_currency = 0 THEN 'price_change_percentage_30d_in_currency' END, CASE WHEN has_circulating_supply = 0 THEN 'circulating_supply' END, CASE WHEN has_total_supply = 0 THEN 'total_supply' END, CASE WHEN has_max_supply = 0 THEN 'max_supply' END, CASE WHEN has_ath = 0 THEN 'ath' END, CASE WHEN has_last_updated = 0 THEN 'last_updated' END], lambda x: x IS NOT NULL) AS names
  FROM flags
),
checks AS (
  SELECT p.payload_id, p.source, p.page, p.fetched_at, p.landed_at, p.http_status,
    CASE WHEN p.http_status <> 200 THEN 'http_error'
         WHEN NOT p.is_json THEN 'not_json'
         WHEN NOT p.is_array THEN 'not_array'
         WHEN coalesce(f.objects, 0) = 0 THEN 'empty'
         WHEN len(m.names) > 0 THEN 'missing_field'
         WHEN f.bad_double = 1 THEN 'bad_double' END AS reason,
    m.names AS names
  FROM parsed p LEFT JOIN flags f USING (payload_id) LEFT JOIN missing m USING (payload_id)
),
pages AS (
  SELECT * FROM (
    SELECT *, reason IS NULL AS valid, CAST(fetched_at AS DATE) AS batch_date,
      row_number() OVER (PARTITION BY source, fetched_at, page ORDER BY (reason IS NULL) DESC, payload_id) AS rn
    FROM checks
  ) WHERE rn = 1
)
