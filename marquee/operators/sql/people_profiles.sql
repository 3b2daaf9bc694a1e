WITH titles AS (
  SELECT * FROM cat QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY
    ingested_at DESC, type NULLS LAST, title NULLS LAST, director NULLS LAST, cast_members NULLS LAST, country NULLS LAST,
    raw_date_added NULLS LAST, year_added NULLS LAST, release_year NULLS LAST, raw_rating NULLS LAST, duration NULLS LAST,
    listed_in NULLS LAST, description NULLS LAST) = 1
),
roles AS (
  SELECT DISTINCT show_id, catalog_year, role, trim(name, WS_CHARS) AS person
  FROM (
    SELECT show_id, catalog_year, 'directed' AS role, unnest(string_split(director, ',')) AS name FROM titles
    UNION ALL
    SELECT show_id, catalog_year, 'acted', unnest(string_split(cast_members, ',')) FROM titles
  )
  WHERE trim(name, WS_CHARS) <> ''
),
people AS (SELECT DISTINCT show_id, person FROM roles),
genres AS (
  SELECT person, trim(genre, WS_CHARS) AS genre, count(*) AS n
  FROM people JOIN (SELECT show_id, unnest(string_split(listed_in, ',')) AS genre FROM titles) USING (show_id)
  GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY person ORDER BY count(*) DESC, trim(genre, WS_CHARS)) = 1
),
partners AS (
  SELECT a.person, b.person AS partner, count(*) AS n
  FROM people a JOIN people b ON a.show_id = b.show_id AND a.person <> b.person
  GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY a.person ORDER BY count(*) DESC, b.person) = 1
)
SELECT r.person, count(*) FILTER (WHERE role = 'directed') AS directed, count(*) FILTER (WHERE role = 'acted') AS acted,
  min(catalog_year) AS first_year, max(catalog_year) AS last_year, any_value(g.genre) AS main_genre,
  any_value(p.partner) AS main_partner, coalesce(any_value(p.n), 0) AS shared_titles
FROM roles r LEFT JOIN genres g ON g.person = r.person LEFT JOIN partners p ON p.person = r.person
GROUP BY r.person
