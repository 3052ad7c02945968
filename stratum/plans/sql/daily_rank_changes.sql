-- uses: cleaned_quotes
SELECT id, ingestion_date, market_cap_rank, previous_rank,
  previous_rank - market_cap_rank AS rank_change FROM (
  SELECT id, ingestion_date, market_cap_rank, lag(market_cap_rank) OVER w AS previous_rank,
    lag(ingestion_date) OVER w AS previous_date
  FROM cleaned_quotes WINDOW w AS (PARTITION BY id ORDER BY ingestion_date)
) WHERE previous_date IS NOT NULL
