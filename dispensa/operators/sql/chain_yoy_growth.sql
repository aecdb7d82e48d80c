t AS (SELECT CASE WHEN o.outlet_id IS NULL THEN 'unregistered' WHEN o.chain_code IS NULL THEN 'independent'
                  ELSE o.chain_code END AS chain, f.atc_code, f.year, sum(f.units) AS ytd
      FROM sales_long f LEFT JOIN outlets o USING (outlet_id) WHERE f.month <= 10 GROUP BY 1, 2, 3),
n AS (SELECT t.chain, d.drug_name, t.year, t.ytd,
             lag(t.ytd) OVER (PARTITION BY t.chain, t.atc_code ORDER BY t.year) AS prev
      FROM t JOIN atc_categories d USING (atc_code))
SELECT chain, drug_name, CAST(year AS INTEGER) AS year,
       round(ytd::DECIMAL(38, 9), 1)::DOUBLE AS ytd_units,
       round(prev::DECIMAL(38, 9), 1)::DOUBLE AS prev_ytd_units,
       round((100.0 * (ytd - prev) / NULLIF(prev, 0))::DECIMAL(38, 9), 1)::DOUBLE AS yoy_pct
FROM n WHERE prev IS NOT NULL
