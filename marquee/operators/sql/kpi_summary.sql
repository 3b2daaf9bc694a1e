WITH s AS (
  SELECT count(*) AS titles, count(*) FILTER (WHERE type = 'Movie') AS movies,
         count(*) FILTER (WHERE type = 'TV Show') AS shows,
         count(DISTINCT country_primary) FILTER (WHERE country_primary <> 'Unknown') AS countries
  FROM sel
), o AS (
  SELECT count(*) AS titles, count(*) FILTER (WHERE type = 'Movie') AS movies,
         count(*) FILTER (WHERE type = 'TV Show') AS shows,
         count(DISTINCT country_primary) FILTER (WHERE country_primary <> 'Unknown') AS countries
  FROM cat
), m AS (
  SELECT 'titles' AS metric, (SELECT titles FROM s) AS selected, (SELECT titles FROM o) AS overall
  UNION ALL SELECT 'movies', (SELECT movies FROM s), (SELECT movies FROM o)
  UNION ALL SELECT 'shows', (SELECT shows FROM s), (SELECT shows FROM o)
  UNION ALL SELECT 'countries', (SELECT countries FROM s), (SELECT countries FROM o)
)
SELECT metric, CAST(selected AS BIGINT) AS selected, CAST(overall AS BIGINT) AS overall,
       CAST(selected - overall AS BIGINT) AS delta
FROM m
