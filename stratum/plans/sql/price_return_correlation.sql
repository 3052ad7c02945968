-- uses: cleaned_quotes
WITH top AS (
  SELECT id FROM cleaned_quotes GROUP BY id ORDER BY sum(market_cap) DESC NULLS LAST, id LIMIT 20
),
s AS (
  SELECT id, ingestion_date, price_change_percentage_24h AS x FROM cleaned_quotes
  WHERE id IN (SELECT id FROM top) AND price_change_percentage_24h IS NOT NULL
),
pairs AS (SELECT a.id AS id_a, b.id AS id_b FROM top a JOIN top b ON a.id < b.id)
SELECT p.id_a, p.id_b, count(sb.x) AS common_dates,
  CASE WHEN count(sb.x) >= 3 THEN corr(sa.x, sb.x) END AS correlation
FROM pairs p
LEFT JOIN s sa ON sa.id = p.id_a
LEFT JOIN s sb ON sb.id = p.id_b AND sb.ingestion_date = sa.ingestion_date
GROUP BY p.id_a, p.id_b
