SELECT * FROM clean_monthly
