m AS (SELECT year, month, sum(units) AS units FROM sales_long GROUP BY year, month),
a AS (SELECT month, avg(units) AS avg_units FROM m GROUP BY month)
SELECT CAST(month AS INTEGER) AS month, avg_units,
       CAST(rank() OVER (ORDER BY avg_units DESC) AS INTEGER) AS season_rank,
       100.0 * (avg_units - min(avg_units) OVER ()) / NULLIF(min(avg_units) OVER (), 0) AS pct_above_trough
FROM a
