m AS (SELECT outlet_id, strftime(date, '%Y-%m') AS month, sum(units) AS units FROM sales_long GROUP BY 1, 2),
l AS (SELECT outlet_id, month, units, lag(units) OVER (PARTITION BY outlet_id ORDER BY month) AS prev FROM m)
SELECT outlet_id, month,
       round(units::DECIMAL(38, 9), 1)::DOUBLE AS units,
       round(prev::DECIMAL(38, 9), 1)::DOUBLE AS prev_month,
       round((units - prev)::DECIMAL(38, 9), 1)::DOUBLE AS change,
       round((100.0 * (units - prev) / NULLIF(prev, 0))::DECIMAL(38, 9), 1)::DOUBLE AS pct_change
FROM l
