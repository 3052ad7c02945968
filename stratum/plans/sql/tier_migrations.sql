-- uses: cleaned_quotes
SELECT id, ingestion_date, previous_date, from_tier, to_tier FROM (
  SELECT id, ingestion_date, lag(ingestion_date) OVER w AS previous_date,
    lag(market_cap_category) OVER w AS from_tier, market_cap_category AS to_tier
  FROM cleaned_quotes WINDOW w AS (PARTITION BY id ORDER BY ingestion_date)
) WHERE previous_date IS NOT NULL AND from_tier IS DISTINCT FROM to_tier
