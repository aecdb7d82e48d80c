b AS (SELECT min(date) AS lo, max(date) AS hi FROM sales_long)
SELECT 'fact_sales' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM sales_long
UNION ALL SELECT 'dim_drug', CAST(count(*) AS BIGINT) FROM atc_categories
UNION ALL SELECT 'dim_date', CAST(coalesce(max(datediff('day', make_date(year(lo), 1, 1), make_date(year(hi), 12, 31)) + 1), 0) AS BIGINT) FROM b
