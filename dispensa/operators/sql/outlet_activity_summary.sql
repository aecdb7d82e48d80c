a AS (SELECT outlet_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days_reported,
             sum((A02BC + A10BA + C07AB + C09AA + C10AA + J01CA + N02BB + N06AB + R05CB + D07AC)) AS total_units FROM clean_daily GROUP BY outlet_id)
SELECT a.outlet_id, a.first_date, a.last_date, CAST(a.days_reported AS BIGINT) AS days_reported,
       CAST(datediff('day', a.first_date, a.last_date) + 1 - a.days_reported AS BIGINT) AS days_missing,
       a.total_units, o.outlet_id IS NOT NULL AS registered, o.chain_code
FROM a LEFT JOIN outlets o USING (outlet_id)
