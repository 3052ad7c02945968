-- uses: cleaned_quotes
SELECT id, min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen, count(*) AS days_observed,
  CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM (SELECT id, ingestion_date, ingestion_date - lag(ingestion_date) OVER (PARTITION BY id ORDER BY ingestion_date) AS gap
      FROM cleaned_quotes)
GROUP BY id
