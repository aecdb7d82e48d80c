m AS (SELECT strftime(date, '%Y-%m') AS month, sum(units) AS units FROM sales_long GROUP BY 1),
l AS (SELECT month, units, lag(units) OVER (ORDER BY month) AS prev,
             count(*) OVER () AS total_months,
             row_number() OVER (ORDER BY month DESC) AS pos FROM m)
SELECT month,
       round(units::DECIMAL(38, 9), 1)::DOUBLE AS units,
       round(prev::DECIMAL(38, 9), 1)::DOUBLE AS prev_month,
       round((units - prev)::DECIMAL(38, 9), 1)::DOUBLE AS change,
       round((100.0 * (units - prev) / NULLIF(prev, 0))::DECIMAL(38, 9), 1)::DOUBLE AS pct_change,
       CAST(total_months AS BIGINT) AS total_months
FROM l WHERE pos <= 12
