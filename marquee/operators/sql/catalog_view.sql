-- The cleaned catalog: one row per catalog_raw row. Besides the cleaned columns it carries
-- the raw date and rating and the stated year, for statements about single cleaning steps.
SELECT
  show_id, type, title, director, cast_members, country,
  parsed_date AS date_added,
  year_added, release_year,
  CASE WHEN raw_rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17', 'NR', 'UR', 'TV-Y', 'TV-Y7',
                           'TV-Y7-FV', 'TV-G', 'TV-PG', 'TV-14', 'TV-MA')
       THEN raw_rating ELSE 'Unknown' END AS rating,
  duration, listed_in, description, ingested_at,
  CAST(coalesce(stated_year, year(parsed_date)) AS INTEGER) AS catalog_year,
  trim(split_part(country, ',', 1), WS_CHARS) AS country_primary,
  raw_date_added, raw_rating, stated_year
FROM (
  SELECT *,
    CAST(CASE
      WHEN regexp_full_match(d, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(d, '%Y-%m-%d')
      WHEN regexp_full_match(d, '\d{4}-\d{1,2}-\d{1,2} \d{2}:\d{2}:\d{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(d, '\d{4}-\d{1,2}-\d{1,2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(d, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(d, '[A-Za-z]+ \d{1,2}, \d{4}') THEN coalesce(try_strptime(d, '%B %d, %Y'), try_strptime(d, '%b %d, %Y'))
      WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(d, '%m/%d/%Y')
    END AS TIMESTAMP) AS parsed_date,
    CASE WHEN regexp_full_match(year_added, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
         THEN TRY_CAST(trunc(TRY_CAST(trim(year_added) AS DOUBLE)) AS INTEGER) END AS stated_year
  FROM (
    SELECT *, trim(date_added, WS_CHARS) AS d, date_added AS raw_date_added, rating AS raw_rating
    FROM catalog_raw
  )
)
