-- uses: payload_tables
WITH per_batch AS (
  SELECT source, batch_date, count(DISTINCT fetched_at) AS runs, count(*) AS pages,
    count(*) FILTER (WHERE valid) AS valid_pages, min(fetched_at) FILTER (WHERE valid) AS loaded_run
  FROM pages GROUP BY source, batch_date
)
SELECT b.source, b.batch_date, b.runs, b.pages, b.valid_pages, b.loaded_run,
  (SELECT count(DISTINCT p.fetched_at) FROM pages p
   WHERE p.source = b.source AND p.batch_date = b.batch_date AND p.fetched_at > b.loaded_run) AS skipped_runs
FROM per_batch b
