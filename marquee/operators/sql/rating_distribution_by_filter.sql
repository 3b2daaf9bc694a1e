SELECT filter_id, rating, CAST(count(*) AS BIGINT) AS titles FROM fsel GROUP BY ALL
