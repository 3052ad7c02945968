SELECT symbol_key, count(*) AS coins, list_sort(list(id)) AS ids
FROM (SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol_key, id
      FROM raw_quotes WHERE symbol IS NOT NULL AND id IS NOT NULL)
GROUP BY symbol_key HAVING count(*) >= 2
