SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(units) AS units FROM sales_long GROUP BY 1
