y AS (SELECT outlet_id, atc_code, year, sum(units) AS ytd FROM sales_long WHERE month <= 10
      GROUP BY outlet_id, atc_code, year),
n AS (SELECT y.outlet_id, d.drug_name, y.year, y.ytd,
             lag(y.ytd) OVER (PARTITION BY y.outlet_id, y.atc_code ORDER BY y.year) AS prev
      FROM y JOIN atc_categories d USING (atc_code))
SELECT outlet_id, drug_name, CAST(year AS INTEGER) AS year,
       round(ytd::DECIMAL(38, 9), 1)::DOUBLE AS ytd_units,
       round(prev::DECIMAL(38, 9), 1)::DOUBLE AS prev_ytd_units,
       round((100.0 * (ytd - prev) / NULLIF(prev, 0))::DECIMAL(38, 9), 1)::DOUBLE AS yoy_pct
FROM n WHERE prev IS NOT NULL
