SELECT movie_pct_selected AS selected, movie_pct_overall AS overall, movie_pct_diff AS diff FROM report
