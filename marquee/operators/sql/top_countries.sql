SELECT country_primary AS country, CAST(count(*) AS BIGINT) AS titles
FROM sel
WHERE country_primary IS NOT NULL AND country_primary <> 'Unknown'
GROUP BY country_primary
ORDER BY titles DESC, country
LIMIT 10
