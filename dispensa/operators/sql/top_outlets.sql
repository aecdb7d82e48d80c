t AS (SELECT outlet_id, sum(units) AS units FROM sales_long GROUP BY outlet_id),
r AS (SELECT outlet_id, units, rank() OVER (ORDER BY units DESC) AS outlet_rank FROM t)
SELECT r.outlet_id, CAST(r.outlet_rank AS INTEGER) AS outlet_rank, r.units, o.outlet_code, o.outlet_name
FROM r LEFT JOIN outlets o USING (outlet_id) WHERE r.outlet_rank <= 20
