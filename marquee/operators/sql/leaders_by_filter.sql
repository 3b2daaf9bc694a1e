WITH py AS (SELECT filter_id, catalog_year, count(*) AS n FROM fsel GROUP BY ALL),
ty AS (SELECT filter_id, type, count(*) AS n FROM fsel WHERE type IS NOT NULL GROUP BY ALL),
co AS (SELECT filter_id, country_primary AS country, count(*) AS n FROM fsel
       WHERE country_primary IS NOT NULL AND country_primary <> 'Unknown' GROUP BY ALL),
ra AS (SELECT filter_id, rating, count(*) AS n FROM fsel GROUP BY ALL),
ge AS (SELECT filter_id, genre, count(*) AS n
       FROM (SELECT filter_id, trim(unnest(string_split(listed_in, ',')), WS_CHARS) AS genre FROM fsel WHERE listed_in IS NOT NULL)
       GROUP BY ALL)
SELECT f.filter_id,
  CAST((SELECT catalog_year FROM py WHERE py.filter_id = f.filter_id ORDER BY n DESC, catalog_year LIMIT 1) AS INTEGER) AS peak_year,
  CAST(coalesce((SELECT max(n) FROM py WHERE py.filter_id = f.filter_id), 0) AS BIGINT) AS peak_titles,
  (SELECT type FROM ty WHERE ty.filter_id = f.filter_id ORDER BY n DESC, type LIMIT 1) AS dominant_type,
  (SELECT country FROM co WHERE co.filter_id = f.filter_id ORDER BY n DESC, country LIMIT 1) AS leading_country,
  CAST(coalesce((SELECT max(n) FROM co WHERE co.filter_id = f.filter_id), 0) AS BIGINT) AS leading_country_titles,
  (SELECT rating FROM ra WHERE ra.filter_id = f.filter_id ORDER BY n DESC, rating LIMIT 1) AS leading_rating,
  (SELECT genre FROM ge WHERE ge.filter_id = f.filter_id ORDER BY n DESC, genre LIMIT 1) AS leading_genre
FROM saved_filters f
