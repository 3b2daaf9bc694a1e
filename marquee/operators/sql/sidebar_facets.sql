SELECT DISTINCT 'type' AS facet, type AS value FROM cat WHERE type IS NOT NULL
UNION
SELECT DISTINCT 'country', country_primary FROM cat WHERE country_primary IS NOT NULL AND country_primary <> 'Unknown'
UNION
SELECT DISTINCT 'rating', rating FROM cat
