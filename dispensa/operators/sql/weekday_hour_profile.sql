SELECT CAST(isodow(date) AS INTEGER) AS weekday, CAST(hour(date) AS INTEGER) AS hour,
       sum((A02BC + A10BA + C07AB + C09AA + C10AA + J01CA + N02BB + N06AB + R05CB + D07AC)) AS units, CAST(count(*) AS BIGINT) AS outlet_hours,
       sum((A02BC + A10BA + C07AB + C09AA + C10AA + J01CA + N02BB + N06AB + R05CB + D07AC)) / count(*) AS units_per_outlet_hour
FROM clean_hourly GROUP BY 1, 2
