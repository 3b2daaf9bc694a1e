SELECT mean_year_selected AS selected, mean_year_overall AS overall, mean_year_diff AS diff FROM report
