-- uses: cleaned_quotes
WITH spans AS (SELECT id, min(ingestion_date) AS first_day, max(ingestion_date) AS last_day FROM cleaned_quotes GROUP BY id),
days AS (SELECT DISTINCT ingestion_date FROM cleaned_quotes),
filled AS (
  SELECT s.id, d.ingestion_date, q.id IS NOT NULL AS is_observed, q.current_price, q.market_cap,
    CASE WHEN q.current_price IS NOT NULL THEN d.ingestion_date END AS price_date
  FROM spans s JOIN days d ON d.ingestion_date BETWEEN s.first_day AND s.last_day
  LEFT JOIN cleaned_quotes q ON q.id = s.id AND q.ingestion_date = d.ingestion_date
)
SELECT id, ingestion_date, is_observed, last_value(current_price IGNORE NULLS) OVER w AS current_price,
  last_value(price_date IGNORE NULLS) OVER w AS price_date, last_value(market_cap IGNORE NULLS) OVER w AS market_cap
FROM filled WINDOW w AS (PARTITION BY id ORDER BY ingestion_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
