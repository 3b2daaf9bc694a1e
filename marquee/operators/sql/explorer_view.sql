SELECT title, type, country_primary AS country, catalog_year AS year_added, release_year, rating, duration, listed_in, description FROM sel
