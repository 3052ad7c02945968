-- uses: cleaned_quotes
WITH marked AS (
  SELECT id, ingestion_date, symbol, name, market_cap_category,
    CASE WHEN lag(ingestion_date) OVER w IS NULL
           OR lag(symbol) OVER w IS DISTINCT FROM symbol OR lag(name) OVER w IS DISTINCT FROM name
           OR lag(market_cap_category) OVER w IS DISTINCT FROM market_cap_category THEN 1 ELSE 0 END AS start
  FROM cleaned_quotes WINDOW w AS (PARTITION BY id ORDER BY ingestion_date)
),
numbered AS (SELECT *, CAST(sum(start) OVER (PARTITION BY id ORDER BY ingestion_date) AS INTEGER) AS version FROM marked),
runs AS (
  SELECT id, version, min(ingestion_date) AS valid_from, arg_max_null(symbol, ingestion_date) AS symbol,
    arg_max_null(name, ingestion_date) AS name, arg_max_null(market_cap_category, ingestion_date) AS market_cap_category
  FROM numbered GROUP BY id, version
)
SELECT id, version, valid_from,
  CAST(lead(valid_from) OVER (PARTITION BY id ORDER BY version) - INTERVAL 1 DAY AS DATE) AS valid_to,
  symbol, name, market_cap_category, lead(valid_from) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current
FROM runs
