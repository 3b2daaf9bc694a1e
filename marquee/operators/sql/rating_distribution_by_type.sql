SELECT type, rating, CAST(count(*) AS BIGINT) AS titles FROM sel WHERE type IS NOT NULL GROUP BY ALL
