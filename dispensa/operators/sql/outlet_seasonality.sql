m AS (SELECT outlet_id, year, month, sum(units) AS units FROM sales_long GROUP BY 1, 2, 3),
n AS (SELECT year, month, sum(units) AS units FROM m GROUP BY 1, 2),
om AS (SELECT outlet_id, month, avg(units) AS a FROM m GROUP BY 1, 2),
nm AS (SELECT month, avg(units) AS a FROM n GROUP BY 1),
oi AS (SELECT outlet_id, month, a / NULLIF(avg(a) OVER (PARTITION BY outlet_id), 0) AS outlet_index FROM om),
ni AS (SELECT month, a / NULLIF(avg(a) OVER (), 0) AS network_index FROM nm)
SELECT oi.outlet_id, CAST(oi.month AS INTEGER) AS month, oi.outlet_index, ni.network_index,
       oi.outlet_index - ni.network_index AS deviation
FROM oi JOIN ni USING (month)
