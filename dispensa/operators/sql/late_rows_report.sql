SELECT outlet_id, date, source_file, received_at,
       CAST(datediff('day', date, CAST(received_at AS DATE)) AS INTEGER) AS lag_days
FROM clean_daily_kept
WHERE received_at IS NOT NULL AND datediff('day', date, CAST(received_at AS DATE)) > 35
