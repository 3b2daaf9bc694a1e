SELECT selected_titles AS selected, overall_titles AS overall, coverage_pct AS pct FROM report
