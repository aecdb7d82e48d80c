e AS (SELECT outlet_id, date, (A02BC + A10BA + C07AB + C09AA + C10AA + J01CA + N02BB + N06AB + R05CB + D07AC) AS exported FROM clean_daily),
r AS (SELECT outlet_id, CAST(date AS DATE) AS date, sum((A02BC + A10BA + C07AB + C09AA + C10AA + J01CA + N02BB + N06AB + R05CB + D07AC)) AS rolled FROM clean_hourly GROUP BY 1, 2)
SELECT coalesce(e.outlet_id, r.outlet_id) AS outlet_id, coalesce(e.date, r.date) AS date,
       e.exported, r.rolled, e.exported - r.rolled AS diff,
       coalesce(abs(e.exported - r.rolled) <= 0.01 * greatest(abs(e.exported), abs(r.rolled))
                OR (e.exported = 0 AND r.rolled = 0), false) AS agrees
FROM e FULL JOIN r ON e.outlet_id = r.outlet_id AND e.date = r.date
