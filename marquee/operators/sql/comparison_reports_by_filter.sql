WITH s AS (
  SELECT filter_id, CAST(count(*) AS BIGINT) AS n, count(*) FILTER (WHERE type = 'Movie') AS movies,
         count(*) FILTER (WHERE country_primary NOT IN ('Unknown', 'United States')) AS intl,
         avg(catalog_year) AS mean, min(catalog_year) AS lo, max(catalog_year) AS hi
  FROM fsel GROUP BY filter_id
), o AS (
  SELECT CAST(count(*) AS BIGINT) AS n, count(*) FILTER (WHERE type = 'Movie') AS movies,
         count(*) FILTER (WHERE country_primary NOT IN ('Unknown', 'United States')) AS intl,
         avg(catalog_year) AS mean, min(catalog_year) AS lo, max(catalog_year) AS hi,
         (SELECT genre FROM (SELECT trim(unnest(string_split(listed_in, ',')), WS_CHARS) AS genre FROM cat WHERE listed_in IS NOT NULL)
           GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1) AS genre
  FROM cat
), ge AS (
  SELECT filter_id, genre, count(*) AS c
  FROM (SELECT filter_id, trim(unnest(string_split(listed_in, ',')), WS_CHARS) AS genre FROM fsel WHERE listed_in IS NOT NULL)
  GROUP BY ALL
), v AS (
  SELECT s.filter_id, s.n AS selected_titles, (SELECT n FROM o) AS overall_titles,
    CAST(s.n AS DOUBLE) / NULLIF((SELECT n FROM o), 0) * 100.0 AS x_cov,
    s.mean AS x_sm, (SELECT mean FROM o) AS x_om,
    CAST(s.intl AS DOUBLE) / NULLIF(s.n, 0) * 100.0 AS x_si,
    CAST((SELECT intl FROM o) AS DOUBLE) / NULLIF((SELECT n FROM o), 0) * 100.0 AS x_oi,
    CAST(s.movies AS DOUBLE) / NULLIF(s.n, 0) * 100.0 AS x_smv,
    CAST((SELECT movies FROM o) AS DOUBLE) / NULLIF((SELECT n FROM o), 0) * 100.0 AS x_omv,
    CAST(s.hi - s.lo AS INTEGER) AS span_selected, CAST((SELECT hi FROM o) - (SELECT lo FROM o) AS INTEGER) AS span_overall,
    (SELECT genre FROM ge WHERE ge.filter_id = s.filter_id ORDER BY c DESC, genre LIMIT 1) AS genre_selected,
    (SELECT genre FROM o) AS genre_overall
  FROM s
), r AS (
  SELECT *,
    ROUND1(x_cov) AS coverage_pct,
    ROUND1N(x_sm) AS mean_year_selected, ROUND1N(x_om) AS mean_year_overall,
    coalesce(ROUND1(x_si), 0.0) AS intl_pct_selected, coalesce(ROUND1(x_oi), 0.0) AS intl_pct_overall,
    coalesce(ROUND1(x_smv), 0.0) AS movie_pct_selected, coalesce(ROUND1(x_omv), 0.0) AS movie_pct_overall
  FROM v
), d AS (
  SELECT *,
    mean_year_selected - mean_year_overall AS x_md,
    intl_pct_selected - intl_pct_overall AS x_id,
    movie_pct_selected - movie_pct_overall AS x_mvd
  FROM r
), e AS (
  SELECT *, ROUND1N(x_md) AS mean_year_diff, ROUND1(x_id) AS intl_pct_diff, ROUND1(x_mvd) AS movie_pct_diff FROM d
)
SELECT filter_id, selected_titles, overall_titles, coverage_pct,
       mean_year_selected, mean_year_overall, mean_year_diff,
       intl_pct_selected, intl_pct_overall, intl_pct_diff,
       movie_pct_selected, movie_pct_overall, movie_pct_diff,
       span_selected, span_overall,
       genre_selected, genre_overall, genre_selected <> genre_overall AS genre_changed,
       CASE WHEN mean_year_diff > 0 THEN 'up' WHEN mean_year_diff < 0 THEN 'down' WHEN mean_year_diff = 0 THEN 'same' END AS mean_year_direction,
       CASE WHEN intl_pct_diff > 0 THEN 'up' WHEN intl_pct_diff < 0 THEN 'down' WHEN intl_pct_diff = 0 THEN 'same' END AS intl_direction,
       CASE WHEN movie_pct_diff > 0 THEN 'up' WHEN movie_pct_diff < 0 THEN 'down' WHEN movie_pct_diff = 0 THEN 'same' END AS movie_direction
FROM e
