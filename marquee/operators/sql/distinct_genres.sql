SELECT DISTINCT trim(unnest(string_split(listed_in, ',')), WS_CHARS) AS genre FROM cat WHERE listed_in IS NOT NULL
