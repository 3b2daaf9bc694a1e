WITH per AS (
  SELECT country_primary AS country, count(*) AS titles FROM sel
  WHERE country_primary IS NOT NULL AND country_primary <> 'Unknown' GROUP BY country_primary
)
SELECT (SELECT country FROM per ORDER BY titles DESC, country LIMIT 1) AS country,
       CAST(coalesce((SELECT max(titles) FROM per), 0) AS BIGINT) AS titles
