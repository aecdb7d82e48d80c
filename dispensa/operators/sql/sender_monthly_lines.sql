l AS (SELECT sender, 'hourly' AS grain, source_file FROM raw_hourly
      UNION ALL SELECT sender, 'daily', source_file FROM raw_daily
      UNION ALL SELECT sender, 'weekly', source_file FROM raw_weekly
      UNION ALL SELECT sender, 'monthly', source_file FROM raw_monthly)
SELECT l.sender, l.grain, CAST(date_trunc('month', a.received_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT l.source_file) AS BIGINT) AS files
FROM l LEFT JOIN arrivals a USING (source_file) GROUP BY 1, 2, 3
