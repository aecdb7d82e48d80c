SELECT atc_code, CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(DISTINCT outlet_id) AS BIGINT) AS outlets
FROM sales_long WHERE units > 0 GROUP BY 1, 2
