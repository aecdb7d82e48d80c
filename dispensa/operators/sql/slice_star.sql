SELECT f.* FROM sales_long f
WHERE f.year IN (2019, 2020)
  AND f.atc_code IN (SELECT atc_code FROM atc_categories WHERE drug_group IN ('Heart and circulation', 'Respiratory'))
