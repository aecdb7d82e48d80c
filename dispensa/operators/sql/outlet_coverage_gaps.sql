d AS (SELECT outlet_id, date, lag(date) OVER (PARTITION BY outlet_id ORDER BY date) AS prev FROM clean_daily)
SELECT outlet_id, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(datediff('day', prev, date) - 1 AS INTEGER) AS days
FROM d WHERE datediff('day', prev, date) > 1
