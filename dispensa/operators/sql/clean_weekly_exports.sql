SELECT * FROM clean_weekly
