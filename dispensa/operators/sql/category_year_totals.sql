SELECT atc_code, year, sum(units) AS units FROM sales_long WHERE month <= 10 GROUP BY atc_code, year
