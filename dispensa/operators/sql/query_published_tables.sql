SELECT d.drug_name, s.year, COUNT(DISTINCT s.outlet_id) AS outlets, SUM(s.units) AS units
FROM sales_long s JOIN atc_categories d ON d.atc_code = s.atc_code
WHERE s.units > 0 GROUP BY d.drug_name, s.year
