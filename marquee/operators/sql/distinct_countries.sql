SELECT DISTINCT country_primary AS country FROM cat WHERE country_primary IS NOT NULL AND country_primary <> 'Unknown'
