-- uses: star_tables
SELECT coin_id, symbol, name, current_rank, market_cap_category, ath, circulating_supply,
  max_supply, total_supply FROM dim_coin
