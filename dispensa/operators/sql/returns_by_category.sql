SELECT atc_code, CAST(date_trunc('month', date) AS DATE) AS month,
       sum(CASE WHEN units < 0 THEN -units ELSE 0.0 END) AS returned_units,
       CAST(count(*) FILTER (WHERE units < 0) AS BIGINT) AS return_days,
       sum(CASE WHEN units > 0 THEN units ELSE 0.0 END) AS sold_units,
       sum(CASE WHEN units < 0 THEN -units ELSE 0.0 END)
         / NULLIF(sum(CASE WHEN units > 0 THEN units ELSE 0.0 END), 0) AS return_rate
FROM sales_long GROUP BY 1, 2
