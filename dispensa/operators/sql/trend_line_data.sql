m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(units) AS units FROM sales_long GROUP BY 1),
a AS (SELECT month, units, avg(units) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mavg FROM m),
latest AS (SELECT max(date) AS d FROM sales_long),
kept AS (SELECT a.* FROM a, latest
         WHERE NOT (a.month = CAST(date_trunc('month', latest.d) AS DATE) AND latest.d < last_day(latest.d)))
SELECT month,
       round(units::DECIMAL(38, 9), 1)::DOUBLE AS units,
       round(mavg::DECIMAL(38, 9), 1)::DOUBLE AS moving_avg_3m,
       month = max(month) OVER () AS is_last,
       max(round(units::DECIMAL(38, 9), 1)::DOUBLE) OVER () AS max_units
FROM kept
