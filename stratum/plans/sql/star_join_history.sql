-- uses: star_tables
SELECT f.*, c.name, c.symbol, c.market_cap_category, d.year, d.month, d.week_of_year,
  d.day_name, d.is_weekend
FROM fact_prices f JOIN dim_coin c ON f.coin_id = c.coin_id JOIN dim_date d ON f.date_id = d.date_id
