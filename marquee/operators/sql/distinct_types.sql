SELECT DISTINCT type FROM cat WHERE type IS NOT NULL
