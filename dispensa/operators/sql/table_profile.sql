SELECT 'sales_hourly' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 18 AS column_count,
       CAST(min(date) AS DATE) AS first_date, CAST(max(date) AS DATE) AS last_date FROM clean_hourly
UNION ALL SELECT 'sales_daily', CAST(count(*) AS BIGINT), 17, min(date), max(date) FROM clean_daily
UNION ALL SELECT 'sales_weekly', CAST(count(*) AS BIGINT), 16, min(date), max(date) FROM clean_weekly
UNION ALL SELECT 'sales_monthly', CAST(count(*) AS BIGINT), 16, min(date), max(date) FROM clean_monthly
UNION ALL SELECT 'sales_long', CAST(count(*) AS BIGINT), 6, min(date), max(date) FROM sales_long
UNION ALL SELECT 'dim_drug', CAST(count(*) AS BIGINT), 3, CAST(NULL AS DATE), CAST(NULL AS DATE) FROM atc_categories
