lines AS (
  SELECT 'hourly' AS grain, outlet_id, CAST(period AS TIMESTAMP) AS period, source_file, year(received_at) AS run_year FROM hourly_lines
  UNION ALL SELECT 'daily' AS grain, outlet_id, CAST(period AS TIMESTAMP) AS period, source_file, year(received_at) AS run_year FROM daily_lines
  UNION ALL SELECT 'weekly' AS grain, outlet_id, CAST(period AS TIMESTAMP) AS period, source_file, year(received_at) AS run_year FROM weekly_lines
  UNION ALL SELECT 'monthly' AS grain, outlet_id, CAST(period AS TIMESTAMP) AS period, source_file, year(received_at) AS run_year FROM monthly_lines
), runs AS (
  SELECT grain, run_year, COUNT(DISTINCT source_file) AS files, COUNT(*) AS lines, COUNT(*) FILTER (WHERE period IS NULL) AS quarantined
  FROM lines GROUP BY grain, run_year
), first_runs AS (
  SELECT grain, outlet_id, period, min(coalesce(run_year, 9999)) AS run_year FROM lines WHERE period IS NOT NULL GROUP BY grain, outlet_id, period
), inserts AS (
  SELECT grain, run_year, COUNT(*) AS inserted FROM first_runs GROUP BY grain, run_year
)
SELECT CAST(r.run_year AS INTEGER) AS run_year, r.grain, r.files, r.lines, r.quarantined, coalesce(i.inserted, 0) AS inserted,
       CAST(SUM(coalesce(i.inserted, 0)) OVER (PARTITION BY r.grain ORDER BY r.run_year NULLS LAST) AS BIGINT) AS table_rows
FROM runs r LEFT JOIN inserts i ON i.grain = r.grain AND i.run_year = coalesce(r.run_year, 9999)
