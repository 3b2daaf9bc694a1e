SELECT metric,
       CASE WHEN diff > 0 THEN 'up' WHEN diff < 0 THEN 'down' WHEN diff = 0 THEN 'same' END AS direction,
       abs(diff) AS magnitude
FROM (
  SELECT 'mean_year' AS metric, mean_year_diff AS diff FROM report
  UNION ALL SELECT 'international_share', intl_pct_diff FROM report
  UNION ALL SELECT 'movie_share', movie_pct_diff FROM report
)
