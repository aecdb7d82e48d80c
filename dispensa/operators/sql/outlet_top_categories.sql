t AS (SELECT outlet_id, atc_code, sum(units) AS units FROM sales_long GROUP BY outlet_id, atc_code),
s AS (SELECT outlet_id, atc_code, units,
             100.0 * units / NULLIF(sum(units) OVER (PARTITION BY outlet_id), 0) AS pct FROM t)
SELECT s.outlet_id, d.drug_name,
       round(s.units::DECIMAL(38, 9), 1)::DOUBLE AS total_units,
       round(s.pct::DECIMAL(38, 9), 2)::DOUBLE AS pct_of_outlet,
       CAST(rank() OVER (PARTITION BY s.outlet_id ORDER BY s.units DESC) AS INTEGER) AS outlet_rank
FROM s JOIN atc_categories d USING (atc_code)
