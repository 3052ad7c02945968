-- uses: cleaned_quotes
SELECT ingestion_date, CAST(position AS INTEGER) AS position, id, market_cap FROM (
  SELECT ingestion_date, id, market_cap,
    row_number() OVER (PARTITION BY ingestion_date ORDER BY market_cap DESC NULLS LAST, id) AS position
  FROM cleaned_quotes
) WHERE position <= 100
