SELECT selected_titles, overall_titles, coverage_pct,
       mean_year_selected, mean_year_overall, mean_year_diff,
       intl_pct_selected, intl_pct_overall, intl_pct_diff,
       movie_pct_selected, movie_pct_overall, movie_pct_diff,
       span_selected, span_overall,
       genre_selected, genre_overall, genre_selected <> genre_overall AS genre_changed,
       CASE WHEN mean_year_diff > 0 THEN 'up' WHEN mean_year_diff < 0 THEN 'down' WHEN mean_year_diff = 0 THEN 'same' END AS mean_year_direction,
       CASE WHEN intl_pct_diff > 0 THEN 'up' WHEN intl_pct_diff < 0 THEN 'down' WHEN intl_pct_diff = 0 THEN 'same' END AS intl_direction,
       CASE WHEN movie_pct_diff > 0 THEN 'up' WHEN movie_pct_diff < 0 THEN 'down' WHEN movie_pct_diff = 0 THEN 'same' END AS movie_direction
FROM report
WHERE selected_titles > 0
