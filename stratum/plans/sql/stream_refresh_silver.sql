-- uses: cleaned_quotes
SELECT id, ingestion_date, ingestion_ts, current_price, market_cap, price_vs_ath_pct,
  volume_to_market_cap_ratio, market_dominance_pct, market_cap_category
FROM cleaned_quotes
