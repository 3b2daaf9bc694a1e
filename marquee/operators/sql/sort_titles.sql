SELECT CAST(row_number() OVER (ORDER BY release_year DESC NULLS LAST, title ASC NULLS LAST, type ASC NULLS LAST,
         country ASC NULLS LAST, year_added ASC NULLS LAST, release_year ASC NULLS LAST, rating ASC NULLS LAST,
         duration ASC NULLS LAST, listed_in ASC NULLS LAST, description ASC NULLS LAST) AS INTEGER) AS position, *
FROM (SELECT title, type, country_primary AS country, catalog_year AS year_added, release_year, rating, duration, listed_in, description FROM sel)
