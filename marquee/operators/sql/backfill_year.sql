SELECT show_id, type, title, director, cast_members, country, date_added, year_added,
       release_year, raw_rating AS rating, duration, listed_in, description, ingested_at,
       catalog_year
FROM cat
