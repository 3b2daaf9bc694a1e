SELECT intl_pct_selected AS selected, intl_pct_overall AS overall, intl_pct_diff AS diff FROM report
