-- uses: cleaned_quotes
WITH prices AS (
  SELECT id, CAST(date_trunc('month', ingestion_date) AS DATE) AS m, arg_max(current_price, ingestion_date) AS price
  FROM cleaned_quotes WHERE current_price > 0 AND isfinite(current_price) GROUP BY ALL
),
returns AS (
  SELECT p.id, p.m, (p.price / b.price - 1) * 100 AS past, (a.price / p.price - 1) * 100 AS next
  FROM prices p JOIN prices b ON b.id = p.id AND b.m = p.m - INTERVAL 1 MONTH
  LEFT JOIN prices a ON a.id = p.id AND a.m = p.m + INTERVAL 1 MONTH
),
ranked AS (SELECT *, ntile(5) OVER (PARTITION BY m ORDER BY past, id) AS fifth FROM returns)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, CAST(fifth AS INTEGER) AS fifth, count(*) AS coins,
  avg(past) AS past_return_pct, avg(next) AS next_return_pct, count(*) - count(next) AS coins_lost
FROM ranked GROUP BY m, fifth
