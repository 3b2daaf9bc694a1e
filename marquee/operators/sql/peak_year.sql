WITH per AS (SELECT catalog_year, count(*) AS titles FROM sel GROUP BY catalog_year)
SELECT CAST((SELECT catalog_year FROM per ORDER BY titles DESC, catalog_year LIMIT 1) AS INTEGER) AS peak_year,
       CAST(coalesce((SELECT max(titles) FROM per), 0) AS BIGINT) AS titles
