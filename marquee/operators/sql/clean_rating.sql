SELECT show_id, type, title, director, cast_members, country, raw_date_added AS date_added,
       year_added, release_year, rating, duration, listed_in, description, ingested_at
FROM cat
