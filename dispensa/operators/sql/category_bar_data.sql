totals AS (SELECT atc_code, sum(units) AS units FROM sales_long GROUP BY atc_code),
shares AS (SELECT atc_code, units, 100.0 * units / NULLIF(sum(units) OVER (), 0) AS pct FROM totals),
top AS (SELECT d.drug_name,
               round(s.units::DECIMAL(38, 9), 1)::DOUBLE AS total_units,
               round(s.pct::DECIMAL(38, 9), 2)::DOUBLE AS pct_of_total
        FROM shares s JOIN atc_categories d USING (atc_code))
SELECT drug_name, total_units, pct_of_total,
       format('{:,.0f}', total_units) || '   (' || format('{:.1f}', pct_of_total) || '%)' AS label,
       max(total_units) OVER () AS max_units
FROM top
