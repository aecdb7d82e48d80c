-- Categories by volume: share of all fact units (known codes or not), rank among known codes.
totals AS (SELECT atc_code, sum(units) AS units FROM sales_long GROUP BY atc_code),
shares AS (SELECT atc_code, units, 100.0 * units / NULLIF(sum(units) OVER (), 0) AS pct FROM totals)
SELECT d.drug_name, d.drug_group,
       round(s.units::DECIMAL(38, 9), 1)::DOUBLE AS total_units,
       round(s.pct::DECIMAL(38, 9), 2)::DOUBLE AS pct_of_total,
       CAST(rank() OVER (ORDER BY s.units DESC) AS INTEGER) AS sales_rank
FROM shares s JOIN atc_categories d USING (atc_code)
