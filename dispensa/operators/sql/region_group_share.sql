r AS (SELECT CASE WHEN o.outlet_id IS NULL THEN 'unregistered' WHEN o.region IS NULL THEN 'unknown'
                  ELSE lower(trim(o.region)) END AS region,
             d.drug_group, sum(f.units) AS units
      FROM sales_long f LEFT JOIN outlets o USING (outlet_id) LEFT JOIN atc_categories d USING (atc_code)
      GROUP BY 1, 2)
SELECT region, drug_group, units, units / NULLIF(sum(units) OVER (PARTITION BY region), 0) AS share FROM r
