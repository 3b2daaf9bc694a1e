SELECT coalesce(ROUND1(xm), 0.0) AS pct_movies, coalesce(ROUND1(xs), 0.0) AS pct_shows
FROM (
  SELECT CAST(count(*) FILTER (WHERE type = 'Movie') AS DOUBLE) / NULLIF(count(*), 0) * 100.0 AS xm,
         CAST(count(*) FILTER (WHERE type = 'TV Show') AS DOUBLE) / NULLIF(count(*), 0) * 100.0 AS xs
  FROM sel
)
