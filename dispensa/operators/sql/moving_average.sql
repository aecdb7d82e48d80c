m AS (SELECT strftime(date, '%Y-%m') AS month, sum(units) AS units FROM sales_long GROUP BY 1),
a AS (SELECT month, units, avg(units) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mavg FROM m)
SELECT month,
       round(units::DECIMAL(38, 9), 1)::DOUBLE AS units,
       round(mavg::DECIMAL(38, 9), 1)::DOUBLE AS moving_avg_3m,
       round((units - mavg)::DECIMAL(38, 9), 1)::DOUBLE AS vs_trend
FROM a
