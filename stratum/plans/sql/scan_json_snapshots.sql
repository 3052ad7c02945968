-- uses: payload_tables
SELECT payload_id, position, id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_percentage_24h, price_change_percentage_7d_in_currency, price_change_percentage_30d_in_currency, circulating_supply, total_supply, max_supply, ath, last_updated FROM typed
