SELECT CASE WHEN o.outlet_id IS NULL THEN 'unregistered' WHEN o.chain_code IS NULL THEN 'independent'
            ELSE o.chain_code END AS chain,
       CAST(date_trunc('month', f.date) AS DATE) AS month, sum(f.units) AS units,
       CAST(count(DISTINCT f.outlet_id) AS BIGINT) AS outlets
FROM sales_long f LEFT JOIN outlets o USING (outlet_id) GROUP BY 1, 2
