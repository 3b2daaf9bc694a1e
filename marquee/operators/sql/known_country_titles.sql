SELECT * EXCLUDE (raw_date_added, raw_rating, stated_year) FROM sel WHERE country_primary IS DISTINCT FROM 'Unknown'
