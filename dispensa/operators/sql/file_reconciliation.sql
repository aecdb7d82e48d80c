l AS (SELECT source_file, 'hourly' AS grain FROM raw_hourly
      UNION ALL SELECT source_file, 'daily' FROM raw_daily
      UNION ALL SELECT source_file, 'weekly' FROM raw_weekly
      UNION ALL SELECT source_file, 'monthly' FROM raw_monthly),
c AS (SELECT source_file, count(*) AS lines, min(grain) AS grain FROM l GROUP BY source_file),
e AS (SELECT source_file, any_value(grain) AS grain, any_value(date_format) AS date_format,
             count(*) FILTER (WHERE received_at IS NULL) AS unreceived FROM export_files GROUP BY source_file)
SELECT coalesce(e.source_file, c.source_file) AS source_file, coalesce(e.grain, c.grain) AS grain,
       e.source_file IS NOT NULL AS listed, CAST(coalesce(c.lines, 0) AS BIGINT) AS lines,
       CASE WHEN e.source_file IS NULL THEN 'unlisted'
            WHEN coalesce(c.lines, 0) = 0 THEN 'empty'
            WHEN e.date_format IS DISTINCT FROM (CASE e.grain WHEN 'hourly' THEN 'M/d/yyyy H:mm'
                 WHEN 'daily' THEN 'M/d/yyyy' WHEN 'weekly' THEN 'M/d/yyyy' WHEN 'monthly' THEN 'yyyy-MM-dd' END)
                 THEN 'wrong_format'
            WHEN e.unreceived > 0 THEN 'no_receipt' ELSE 'ok' END AS status
FROM e FULL JOIN c USING (source_file)
