SELECT * FROM clean_daily
