SELECT id AS coin_id,
  CAST(year(ingestion_date) * 10000 + month(ingestion_date) * 100 + day(ingestion_date) AS INTEGER) AS date_id,
  ingestion_date, current_price, market_cap, total_volume,
  price_change_percentage_7d_in_currency AS price_change_pct_7d,
  price_change_percentage_30d_in_currency AS price_change_pct_30d, price_vs_ath_pct, market_dominance_pct
FROM prior_prices
