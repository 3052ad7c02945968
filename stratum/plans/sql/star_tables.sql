-- The star tables over cleaned_quotes (DuckDB dialect): fact, coin dimension, date dimension.
fact_prices AS (
  SELECT id AS coin_id,
    CAST(year(ingestion_date) * 10000 + month(ingestion_date) * 100 + day(ingestion_date) AS INTEGER) AS date_id,
    ingestion_date, current_price, market_cap, total_volume, high_24h, low_24h, price_change_24h,
    price_change_percentage_24h, price_change_percentage_7d_in_currency AS price_change_pct_7d,
    price_change_percentage_30d_in_currency AS price_change_pct_30d, price_vs_ath_pct,
    volume_to_market_cap_ratio, market_dominance_pct
  FROM cleaned_quotes
),
dim_coin AS (
  SELECT id AS coin_id, symbol, name, market_cap_rank AS current_rank, market_cap_category, ath,
    circulating_supply, max_supply, total_supply, ingestion_date AS source_date
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_date DESC) AS rn FROM cleaned_quotes)
  WHERE rn = 1
),
dim_date AS (
  SELECT ingestion_date,
    CAST(year(ingestion_date) * 10000 + month(ingestion_date) * 100 + day(ingestion_date) AS INTEGER) AS date_id,
    CAST(year(ingestion_date) AS INTEGER) AS year, CAST(quarter(ingestion_date) AS INTEGER) AS quarter,
    CAST(month(ingestion_date) AS INTEGER) AS month, monthname(ingestion_date) AS month_name,
    CAST(weekofyear(ingestion_date) AS INTEGER) AS week_of_year,
    CAST(dayofweek(ingestion_date) + 1 AS INTEGER) AS day_of_week, dayname(ingestion_date) AS day_name,
    dayofweek(ingestion_date) IN (0, 6) AS is_weekend
  FROM (SELECT DISTINCT ingestion_date FROM cleaned_quotes)
)
