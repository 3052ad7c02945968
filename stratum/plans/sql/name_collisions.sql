-- uses: star_tables
SELECT name, count(*) AS coins, list_sort(list(coin_id)) AS coin_ids
FROM dim_coin WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
