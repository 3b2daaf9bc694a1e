SELECT country_primary AS country, catalog_year, CAST(count(*) AS BIGINT) AS titles FROM sel WHERE country_primary IS NOT NULL AND country_primary <> 'Unknown' GROUP BY ALL
