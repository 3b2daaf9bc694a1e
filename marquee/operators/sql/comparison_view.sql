-- The default selection against the whole catalog, every value of the comparison report.
SELECT *,
  ROUND1N(x_md) AS mean_year_diff, ROUND1(x_id) AS intl_pct_diff, ROUND1(x_mvd) AS movie_pct_diff
FROM (
  SELECT *,
    mean_year_selected - mean_year_overall AS x_md,
    intl_pct_selected - intl_pct_overall AS x_id,
    movie_pct_selected - movie_pct_overall AS x_mvd
  FROM (
    SELECT *,
      ROUND1(x_cov) AS coverage_pct,
      ROUND1N(x_sm) AS mean_year_selected, ROUND1N(x_om) AS mean_year_overall,
      coalesce(ROUND1(x_si), 0.0) AS intl_pct_selected, coalesce(ROUND1(x_oi), 0.0) AS intl_pct_overall,
      coalesce(ROUND1(x_smv), 0.0) AS movie_pct_selected, coalesce(ROUND1(x_omv), 0.0) AS movie_pct_overall
    FROM (
      SELECT
        s.n AS selected_titles, o.n AS overall_titles,
        CAST(s.n AS DOUBLE) / NULLIF(o.n, 0) * 100.0 AS x_cov,
        s.mean AS x_sm, o.mean AS x_om,
        CAST(s.intl AS DOUBLE) / NULLIF(s.n, 0) * 100.0 AS x_si,
        CAST(o.intl AS DOUBLE) / NULLIF(o.n, 0) * 100.0 AS x_oi,
        CAST(s.movies AS DOUBLE) / NULLIF(s.n, 0) * 100.0 AS x_smv,
        CAST(o.movies AS DOUBLE) / NULLIF(o.n, 0) * 100.0 AS x_omv,
        CAST(s.hi - s.lo AS INTEGER) AS span_selected, CAST(o.hi - o.lo AS INTEGER) AS span_overall,
        (SELECT genre FROM (SELECT trim(unnest(string_split(listed_in, ',')), WS_CHARS) AS genre FROM sel WHERE listed_in IS NOT NULL)
          GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1) AS genre_selected,
        (SELECT genre FROM (SELECT trim(unnest(string_split(listed_in, ',')), WS_CHARS) AS genre FROM cat WHERE listed_in IS NOT NULL)
          GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1) AS genre_overall
      FROM (
        SELECT
          (SELECT struct_pack(n := CAST(count(*) AS BIGINT), movies := count(*) FILTER (WHERE type = 'Movie'),
                  intl := count(*) FILTER (WHERE country_primary NOT IN ('Unknown', 'United States')),
                  mean := avg(catalog_year), lo := min(catalog_year), hi := max(catalog_year)) FROM sel) AS s,
          (SELECT struct_pack(n := CAST(count(*) AS BIGINT), movies := count(*) FILTER (WHERE type = 'Movie'),
                  intl := count(*) FILTER (WHERE country_primary NOT IN ('Unknown', 'United States')),
                  mean := avg(catalog_year), lo := min(catalog_year), hi := max(catalog_year)) FROM cat) AS o
      )
    )
  )
)
