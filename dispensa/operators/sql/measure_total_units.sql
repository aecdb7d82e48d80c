SELECT year, d.drug_group, sum(units) AS units
FROM sales_long f LEFT JOIN atc_categories d USING (atc_code) GROUP BY year, d.drug_group
