-- uses: star_tables
WITH newest AS (
  SELECT id, name, market_cap, lower(regexp_replace(name, '[\s\x0b\x{0085}\p{Z}]', '', 'g')) AS plain
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_date DESC) AS place FROM cleaned_quotes)
  WHERE place = 1 AND market_cap > 0
),
coins AS (SELECT * FROM newest WHERE plain <> ''),
near AS (
  SELECT c.id, c.name, o.id AS original_id, o.name AS original_name, CASE WHEN c.plain = o.plain THEN 0 ELSE 1 END AS name_distance,
    o.market_cap / c.market_cap AS cap_ratio, row_number() OVER (PARTITION BY c.id ORDER BY o.market_cap DESC, o.id) AS place
  FROM coins c JOIN coins o ON o.market_cap >= 100 * c.market_cap AND abs(length(o.plain) - length(c.plain)) <= 1
  WHERE c.plain = o.plain OR EXISTS (
    SELECT 1 FROM range(0, greatest(length(c.plain), length(o.plain))) r(i)
    WHERE left(c.plain, i) = left(o.plain, i)
      AND substr(c.plain, i + 1 + CAST(length(c.plain) >= length(o.plain) AS INT)) = substr(o.plain, i + 1 + CAST(length(o.plain) >= length(c.plain) AS INT))
  )
)
SELECT id, name, original_id, original_name, CAST(name_distance AS INTEGER) AS name_distance, cap_ratio FROM near WHERE place = 1
