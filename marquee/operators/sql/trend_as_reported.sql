-- The catalog is formed anew for every year of receipt.
WITH years AS (
  SELECT unnest(range((SELECT min(year(ingested_at)) FROM cat), (SELECT max(year(ingested_at)) FROM cat) + 1)) AS as_of_year
),
known AS (
  SELECT as_of_year, catalog_year FROM years JOIN cat ON year(ingested_at) <= as_of_year
  QUALIFY row_number() OVER (PARTITION BY as_of_year, show_id ORDER BY
    ingested_at DESC, type NULLS LAST, title NULLS LAST, director NULLS LAST, cast_members NULLS LAST, country NULLS LAST,
    raw_date_added NULLS LAST, year_added NULLS LAST, release_year NULLS LAST, raw_rating NULLS LAST, duration NULLS LAST,
    listed_in NULLS LAST, description NULLS LAST) = 1
),
counts AS (
  SELECT as_of_year, catalog_year, count(*) AS titles FROM known WHERE catalog_year IS NOT NULL GROUP BY ALL
),
shares AS (
  SELECT c.*, CAST(c.titles AS DOUBLE) / l.titles * 100.0 AS share
  FROM counts c LEFT JOIN counts l ON l.catalog_year = c.catalog_year AND l.as_of_year = (SELECT max(as_of_year) FROM years)
)
SELECT CAST(as_of_year AS INTEGER) AS as_of_year, catalog_year, titles, ROUND1(share) AS pct_of_latest FROM shares
