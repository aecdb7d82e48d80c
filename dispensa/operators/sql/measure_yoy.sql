p AS (SELECT f.year, d.drug_name, sum(f.units) AS units
      FROM sales_long f JOIN atc_categories d USING (atc_code) GROUP BY f.year, d.drug_name),
b AS (SELECT min(year) AS lo, max(year) AS hi FROM sales_long),
k AS (SELECT year, drug_name FROM p UNION SELECT year + 1, drug_name FROM p)
SELECT CAST(k.year AS INTEGER) AS year, k.drug_name, coalesce(c.units, 0.0) AS units, q.units AS prior_units,
       (coalesce(c.units, 0.0) - q.units) / NULLIF(q.units, 0) AS yoy
FROM k JOIN b ON k.year BETWEEN b.lo AND b.hi
LEFT JOIN p c ON c.year = k.year AND c.drug_name = k.drug_name
LEFT JOIN p q ON q.year = k.year - 1 AND q.drug_name = k.drug_name
