WITH g AS (
  SELECT trim(unnest(string_split(listed_in, ',')), WS_CHARS) AS genre FROM sel WHERE listed_in IS NOT NULL
)
SELECT genre, CAST(count(*) AS BIGINT) AS titles FROM g GROUP BY genre ORDER BY titles DESC, genre LIMIT 15
