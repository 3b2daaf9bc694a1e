SELECT CAST(count(DISTINCT country_primary) FILTER (WHERE country_primary <> 'Unknown') AS BIGINT) AS countries FROM sel
