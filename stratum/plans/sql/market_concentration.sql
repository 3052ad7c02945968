-- uses: cleaned_quotes
WITH c AS (
  SELECT ingestion_date, id, market_cap,
    market_cap / sum(CAST(market_cap AS DOUBLE)) OVER (PARTITION BY ingestion_date) * 1e2 AS share,
    row_number() OVER (PARTITION BY ingestion_date ORDER BY market_cap DESC, id) AS pos
  FROM cleaned_quotes WHERE market_cap > 0
)
SELECT ingestion_date, sum(share * share) AS hhi, sum(share) FILTER (WHERE pos <= 10) AS top10_share_pct, count(*) AS coins
FROM c GROUP BY ingestion_date
