SELECT CAST(count(*) AS BIGINT) AS titles FROM sel
