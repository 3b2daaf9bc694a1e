SELECT * EXCLUDE (raw_date_added, raw_rating, stated_year) FROM cat
