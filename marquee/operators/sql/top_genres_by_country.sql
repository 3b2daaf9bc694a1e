SELECT country, genre, titles, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT country, genre, titles, row_number() OVER (PARTITION BY country ORDER BY titles DESC, genre) AS rank
  FROM (
    SELECT country, genre, CAST(count(*) AS BIGINT) AS titles
    FROM (
      SELECT country_primary AS country, trim(unnest(string_split(listed_in, ',')), WS_CHARS) AS genre
      FROM sel WHERE listed_in IS NOT NULL AND country_primary IS NOT NULL AND country_primary <> 'Unknown'
    )
    GROUP BY country, genre
  )
)
WHERE rank <= 15
