SELECT filter_id, * EXCLUDE (filter_id, search_term, sort_by, sort_desc, raw_date_added, raw_rating, stated_year) FROM fsel
