SELECT atc_code, sum(units) AS units FROM sales_long GROUP BY atc_code
