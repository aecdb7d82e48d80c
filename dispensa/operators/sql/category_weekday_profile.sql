w AS (SELECT atc_code, CAST(isodow(date) AS INTEGER) AS weekday, sum(units) AS units FROM sales_long GROUP BY 1, 2)
SELECT d.drug_name, w.weekday, w.units, w.units / NULLIF(sum(w.units) OVER (PARTITION BY w.atc_code), 0) AS share_of_week
FROM w JOIN atc_categories d USING (atc_code)
