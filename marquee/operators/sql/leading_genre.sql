WITH g AS (
  SELECT trim(unnest(string_split(listed_in, ',')), WS_CHARS) AS genre FROM sel WHERE listed_in IS NOT NULL
)
SELECT (SELECT genre FROM g GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1) AS genre
