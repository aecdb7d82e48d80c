SELECT * FROM sales_long
