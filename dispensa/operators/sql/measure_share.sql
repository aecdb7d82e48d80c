t AS (SELECT year, sum(units) AS total FROM sales_long GROUP BY year),
s AS (SELECT f.year, d.drug_name, sum(f.units) AS units
      FROM sales_long f JOIN atc_categories d USING (atc_code)
      WHERE d.drug_group = 'Heart and circulation' GROUP BY f.year, d.drug_name)
SELECT s.year, s.drug_name, s.units, s.units / NULLIF(t.total, 0) AS share FROM s JOIN t USING (year)
