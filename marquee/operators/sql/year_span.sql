SELECT span_selected AS selected, span_overall AS overall FROM report
