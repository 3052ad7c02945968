-- uses: star_tables
SELECT * FROM dim_date
