w AS (SELECT CAST(isodow(date) AS INTEGER) AS weekday, dayname(date) AS weekday_name, sum(units) AS units
      FROM sales_long GROUP BY 1, 2)
SELECT weekday, weekday_name, units,
       100.0 * units / max(units) OVER () AS pct_of_peak,
       100.0 * (units - min(units) OVER ()) / NULLIF(min(units) OVER (), 0) AS pct_above_trough
FROM w
