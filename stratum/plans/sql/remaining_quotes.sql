-- The raw quotes without those of the feed manual_backfill, under the raw table's name, and the dates that feed touched.
landed_quotes AS (SELECT * FROM raw_quotes),
touched AS (SELECT DISTINCT ingestion_date FROM landed_quotes WHERE source = 'manual_backfill'),
raw_quotes AS (SELECT * FROM landed_quotes WHERE source <> 'manual_backfill')
