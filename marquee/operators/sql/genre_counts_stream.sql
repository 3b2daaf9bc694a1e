SELECT genre, CAST(count(*) AS BIGINT) AS titles FROM (SELECT trim(unnest(string_split(listed_in, ',')), WS_CHARS) AS genre FROM cat WHERE listed_in IS NOT NULL) GROUP BY genre
