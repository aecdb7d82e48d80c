weeks AS (
  SELECT outlet_id, atc_code, date, SUM(units) OVER week AS demand, COUNT(*) OVER week AS days FROM sales_long
  WINDOW week AS (PARTITION BY outlet_id, atc_code ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT outlet_id, atc_code, CAST(month(date) AS INTEGER) AS month, COUNT(*) AS weeks, AVG(demand) AS mean_week_units,
       list_sort(list(demand))[CAST((COUNT(*) * 95 + 99) // 100 AS BIGINT)] AS reorder_level
FROM weeks WHERE days = 7 GROUP BY ALL
