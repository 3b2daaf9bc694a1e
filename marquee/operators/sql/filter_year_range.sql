SELECT * EXCLUDE (raw_date_added, raw_rating, stated_year) FROM cat WHERE catalog_year BETWEEN 2016 AND 2019
