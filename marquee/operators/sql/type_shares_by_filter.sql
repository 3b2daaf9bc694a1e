SELECT filter_id, coalesce(ROUND1(xm), 0.0) AS pct_movies, coalesce(ROUND1(xs), 0.0) AS pct_shows
FROM (
  SELECT f.filter_id,
         CAST(count(s.filter_id) FILTER (WHERE s.type = 'Movie') AS DOUBLE) / NULLIF(count(s.filter_id), 0) * 100.0 AS xm,
         CAST(count(s.filter_id) FILTER (WHERE s.type = 'TV Show') AS DOUBLE) / NULLIF(count(s.filter_id), 0) * 100.0 AS xs
  FROM saved_filters f LEFT JOIN fsel s ON s.filter_id = f.filter_id
  GROUP BY f.filter_id
)
