SELECT genre_selected AS selected, genre_overall AS overall, genre_selected <> genre_overall AS changed FROM report
