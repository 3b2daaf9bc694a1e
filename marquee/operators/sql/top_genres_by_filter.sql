SELECT filter_id, genre, titles, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT filter_id, genre, titles, row_number() OVER (PARTITION BY filter_id ORDER BY titles DESC, genre) AS rank
  FROM (
    SELECT filter_id, genre, CAST(count(*) AS BIGINT) AS titles
    FROM (SELECT filter_id, trim(unnest(string_split(listed_in, ',')), WS_CHARS) AS genre FROM fsel WHERE listed_in IS NOT NULL)
    GROUP BY filter_id, genre
  )
)
WHERE rank <= 15
