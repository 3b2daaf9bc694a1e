-- Each saved selection's catalog rows, with its filter_id and search and sort settings.
SELECT f.filter_id, f.search_term, f.sort_by, f.sort_desc, c.*
FROM saved_filters f
JOIN cat c
  ON (f.type IS NULL OR c.type = f.type)
 AND (f.country IS NULL OR c.country_primary = f.country)
 AND (f.rating IS NULL OR c.rating = f.rating)
 AND c.catalog_year BETWEEN
       coalesce(f.year_from, (SELECT CASE WHEN min(catalog_year) IS NULL THEN NULL
                                          WHEN max(catalog_year) < 2015 THEN min(catalog_year)
                                          ELSE greatest(min(catalog_year), 2015) END FROM cat))
   AND coalesce(f.year_to, (SELECT max(catalog_year) FROM cat))
