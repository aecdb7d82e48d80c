totals AS (SELECT atc_code, sum(units) AS units FROM sales_long GROUP BY atc_code),
shares AS (SELECT atc_code, units, 100.0 * units / NULLIF(sum(units) OVER (), 0) AS pct FROM totals),
named AS (SELECT d.drug_name, s.units, s.pct,
                 row_number() OVER (ORDER BY s.units DESC, d.drug_name) AS pos,
                 lead(s.units) OVER (ORDER BY s.units DESC, d.drug_name) AS next_units
          FROM shares s JOIN atc_categories d USING (atc_code))
SELECT max(drug_name) FILTER (WHERE pos = 1) AS leader,
       max(pct) FILTER (WHERE pos = 1) AS leader_pct,
       max(units / NULLIF(next_units, 0)) FILTER (WHERE pos = 1) AS leader_multiple,
       CAST(count(*) FILTER (WHERE pct < 10) AS BIGINT) AS n_under
FROM named
