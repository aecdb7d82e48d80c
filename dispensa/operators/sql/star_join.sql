SELECT f.outlet_id, f.date, f.atc_code, f.units, CAST(quarter(f.date) AS INTEGER) AS quarter,
       monthname(f.date) AS month_name, CAST(isodow(f.date) AS INTEGER) AS weekday,
       isodow(f.date) IN (6, 7) AS is_weekend, d.drug_name, d.drug_group
FROM sales_long f LEFT JOIN atc_categories d USING (atc_code)
