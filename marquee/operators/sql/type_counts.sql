SELECT CAST(count(*) FILTER (WHERE type = 'Movie') AS BIGINT) AS movies,
       CAST(count(*) FILTER (WHERE type = 'TV Show') AS BIGINT) AS shows
FROM sel
