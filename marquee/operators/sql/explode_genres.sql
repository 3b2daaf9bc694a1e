SELECT * EXCLUDE (piece), trim(piece, WS_CHARS) AS genre
FROM (
  SELECT * EXCLUDE (raw_date_added, raw_rating, stated_year), unnest(string_split(listed_in, ',')) AS piece
  FROM cat WHERE listed_in IS NOT NULL
)
