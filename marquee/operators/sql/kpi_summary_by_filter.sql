WITH s AS (
  SELECT f.filter_id,
         count(s.filter_id) AS titles,
         count(s.filter_id) FILTER (WHERE s.type = 'Movie') AS movies,
         count(s.filter_id) FILTER (WHERE s.type = 'TV Show') AS shows,
         count(DISTINCT s.country_primary) FILTER (WHERE s.country_primary <> 'Unknown') AS countries
  FROM saved_filters f LEFT JOIN fsel s ON s.filter_id = f.filter_id
  GROUP BY f.filter_id
), o AS (
  SELECT count(*) AS titles, count(*) FILTER (WHERE type = 'Movie') AS movies,
         count(*) FILTER (WHERE type = 'TV Show') AS shows,
         count(DISTINCT country_primary) FILTER (WHERE country_primary <> 'Unknown') AS countries
  FROM cat
), m AS (
  SELECT filter_id, 'titles' AS metric, s.titles AS selected, (SELECT titles FROM o) AS overall FROM s
  UNION ALL SELECT filter_id, 'movies', s.movies, (SELECT movies FROM o) FROM s
  UNION ALL SELECT filter_id, 'shows', s.shows, (SELECT shows FROM o) FROM s
  UNION ALL SELECT filter_id, 'countries', s.countries, (SELECT countries FROM o) FROM s
)
SELECT filter_id, metric, CAST(selected AS BIGINT) AS selected, CAST(overall AS BIGINT) AS overall,
       CAST(selected - overall AS BIGINT) AS delta
FROM m
