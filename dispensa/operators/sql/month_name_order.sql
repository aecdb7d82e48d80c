SELECT CAST(month AS INTEGER) AS month_number, monthname(make_date(2000, month, 1)) AS month_name,
       sum(units) AS units
FROM sales_long GROUP BY month
