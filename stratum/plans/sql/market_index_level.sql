-- uses: cleaned_quotes
WITH caps AS (SELECT id, ingestion_date, market_cap FROM cleaned_quotes WHERE market_cap > 0),
days AS (SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous FROM (SELECT DISTINCT ingestion_date FROM caps)),
members AS (SELECT * FROM caps QUALIFY row_number() OVER (PARTITION BY ingestion_date ORDER BY market_cap DESC, id) <= 100),
moves AS (
  SELECT d.ingestion_date, d.previous, sum(c.market_cap)::double / sum(m.market_cap)::double AS ratio, count(c.id) AS coins
  FROM days d LEFT JOIN (members m JOIN caps c ON c.id = m.id) ON m.ingestion_date = d.previous AND c.ingestion_date = d.ingestion_date
  GROUP BY ALL
)
SELECT ingestion_date, 100 * exp(sum(ln(coalesce(ratio, 1))) OVER (ORDER BY ingestion_date)) AS index_level,
  CASE WHEN previous IS NOT NULL THEN (coalesce(ratio, 1) - 1) * 100 END AS change_pct,
  CASE WHEN previous IS NOT NULL THEN coins END AS coins_compared
FROM moves
