SELECT rating, CAST(count(*) AS BIGINT) AS titles FROM sel GROUP BY rating
