SELECT catalog_year, CAST(count(*) AS BIGINT) AS titles FROM cat WHERE catalog_year IS NOT NULL GROUP BY catalog_year
