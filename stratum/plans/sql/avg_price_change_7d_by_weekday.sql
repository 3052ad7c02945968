-- uses: star_tables
SELECT d.day_of_week, d.day_name, avg(f.price_change_pct_7d) AS avg_price_change_7d
FROM fact_prices f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.day_of_week, d.day_name
