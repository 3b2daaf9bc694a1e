SELECT filter_id, country, titles, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT filter_id, country, titles, row_number() OVER (PARTITION BY filter_id ORDER BY titles DESC, country) AS rank
  FROM (
    SELECT filter_id, country_primary AS country, CAST(count(*) AS BIGINT) AS titles
    FROM fsel WHERE country_primary IS NOT NULL AND country_primary <> 'Unknown'
    GROUP BY filter_id, country_primary
  )
)
WHERE rank <= 10
