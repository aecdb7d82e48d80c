SELECT 'sales_hourly' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM clean_hourly
UNION ALL SELECT 'sales_daily', CAST(count(*) AS BIGINT) FROM clean_daily
UNION ALL SELECT 'sales_weekly', CAST(count(*) AS BIGINT) FROM clean_weekly
UNION ALL SELECT 'sales_monthly', CAST(count(*) AS BIGINT) FROM clean_monthly
UNION ALL SELECT 'sales_long', CAST(count(*) AS BIGINT) FROM sales_long
UNION ALL SELECT 'drug_categories', CAST(count(*) AS BIGINT) FROM atc_categories
