hourly_v AS (
  SELECT outlet_id, period, CASE WHEN isnan(A02BC) THEN 0.0 ELSE coalesce(A02BC, 0.0) END AS A02BC, CASE WHEN isnan(A10BA) THEN 0.0 ELSE coalesce(A10BA, 0.0) END AS A10BA, CASE WHEN isnan(C07AB) THEN 0.0 ELSE coalesce(C07AB, 0.0) END AS C07AB, CASE WHEN isnan(C09AA) THEN 0.0 ELSE coalesce(C09AA, 0.0) END AS C09AA, CASE WHEN isnan(C10AA) THEN 0.0 ELSE coalesce(C10AA, 0.0) END AS C10AA, CASE WHEN isnan(J01CA) THEN 0.0 ELSE coalesce(J01CA, 0.0) END AS J01CA, CASE WHEN isnan(N02BB) THEN 0.0 ELSE coalesce(N02BB, 0.0) END AS N02BB, CASE WHEN isnan(N06AB) THEN 0.0 ELSE coalesce(N06AB, 0.0) END AS N06AB, CASE WHEN isnan(R05CB) THEN 0.0 ELSE coalesce(R05CB, 0.0) END AS R05CB, CASE WHEN isnan(D07AC) THEN 0.0 ELSE coalesce(D07AC, 0.0) END AS D07AC, sent_hour AS Hour, weekday_name AS weekday FROM hourly_lines WHERE period IS NOT NULL
),
hourly_c AS (
  SELECT outlet_id, period, count(*) AS n_versions, sum(n) AS n_lines
  FROM (SELECT *, count(*) AS n FROM hourly_v GROUP BY ALL)
  GROUP BY outlet_id, period HAVING count(*) >= 2
),
daily_v AS (
  SELECT outlet_id, period, CASE WHEN isnan(A02BC) THEN 0.0 ELSE coalesce(A02BC, 0.0) END AS A02BC, CASE WHEN isnan(A10BA) THEN 0.0 ELSE coalesce(A10BA, 0.0) END AS A10BA, CASE WHEN isnan(C07AB) THEN 0.0 ELSE coalesce(C07AB, 0.0) END AS C07AB, CASE WHEN isnan(C09AA) THEN 0.0 ELSE coalesce(C09AA, 0.0) END AS C09AA, CASE WHEN isnan(C10AA) THEN 0.0 ELSE coalesce(C10AA, 0.0) END AS C10AA, CASE WHEN isnan(J01CA) THEN 0.0 ELSE coalesce(J01CA, 0.0) END AS J01CA, CASE WHEN isnan(N02BB) THEN 0.0 ELSE coalesce(N02BB, 0.0) END AS N02BB, CASE WHEN isnan(N06AB) THEN 0.0 ELSE coalesce(N06AB, 0.0) END AS N06AB, CASE WHEN isnan(R05CB) THEN 0.0 ELSE coalesce(R05CB, 0.0) END AS R05CB, CASE WHEN isnan(D07AC) THEN 0.0 ELSE coalesce(D07AC, 0.0) END AS D07AC, weekday_name AS weekday FROM daily_lines WHERE period IS NOT NULL
),
daily_c AS (
  SELECT outlet_id, period, count(*) AS n_versions, sum(n) AS n_lines
  FROM (SELECT *, count(*) AS n FROM daily_v GROUP BY ALL)
  GROUP BY outlet_id, period HAVING count(*) >= 2
),
weekly_v AS (
  SELECT outlet_id, period, CASE WHEN isnan(A02BC) THEN 0.0 ELSE coalesce(A02BC, 0.0) END AS A02BC, CASE WHEN isnan(A10BA) THEN 0.0 ELSE coalesce(A10BA, 0.0) END AS A10BA, CASE WHEN isnan(C07AB) THEN 0.0 ELSE coalesce(C07AB, 0.0) END AS C07AB, CASE WHEN isnan(C09AA) THEN 0.0 ELSE coalesce(C09AA, 0.0) END AS C09AA, CASE WHEN isnan(C10AA) THEN 0.0 ELSE coalesce(C10AA, 0.0) END AS C10AA, CASE WHEN isnan(J01CA) THEN 0.0 ELSE coalesce(J01CA, 0.0) END AS J01CA, CASE WHEN isnan(N02BB) THEN 0.0 ELSE coalesce(N02BB, 0.0) END AS N02BB, CASE WHEN isnan(N06AB) THEN 0.0 ELSE coalesce(N06AB, 0.0) END AS N06AB, CASE WHEN isnan(R05CB) THEN 0.0 ELSE coalesce(R05CB, 0.0) END AS R05CB, CASE WHEN isnan(D07AC) THEN 0.0 ELSE coalesce(D07AC, 0.0) END AS D07AC FROM weekly_lines WHERE period IS NOT NULL
),
weekly_c AS (
  SELECT outlet_id, period, count(*) AS n_versions, sum(n) AS n_lines
  FROM (SELECT *, count(*) AS n FROM weekly_v GROUP BY ALL)
  GROUP BY outlet_id, period HAVING count(*) >= 2
),
monthly_v AS (
  SELECT outlet_id, period, CASE WHEN isnan(A02BC) THEN 0.0 ELSE coalesce(A02BC, 0.0) END AS A02BC, CASE WHEN isnan(A10BA) THEN 0.0 ELSE coalesce(A10BA, 0.0) END AS A10BA, CASE WHEN isnan(C07AB) THEN 0.0 ELSE coalesce(C07AB, 0.0) END AS C07AB, CASE WHEN isnan(C09AA) THEN 0.0 ELSE coalesce(C09AA, 0.0) END AS C09AA, CASE WHEN isnan(C10AA) THEN 0.0 ELSE coalesce(C10AA, 0.0) END AS C10AA, CASE WHEN isnan(J01CA) THEN 0.0 ELSE coalesce(J01CA, 0.0) END AS J01CA, CASE WHEN isnan(N02BB) THEN 0.0 ELSE coalesce(N02BB, 0.0) END AS N02BB, CASE WHEN isnan(N06AB) THEN 0.0 ELSE coalesce(N06AB, 0.0) END AS N06AB, CASE WHEN isnan(R05CB) THEN 0.0 ELSE coalesce(R05CB, 0.0) END AS R05CB, CASE WHEN isnan(D07AC) THEN 0.0 ELSE coalesce(D07AC, 0.0) END AS D07AC FROM monthly_lines WHERE period IS NOT NULL
),
monthly_c AS (
  SELECT outlet_id, period, count(*) AS n_versions, sum(n) AS n_lines
  FROM (SELECT *, count(*) AS n FROM monthly_v GROUP BY ALL)
  GROUP BY outlet_id, period HAVING count(*) >= 2
)
SELECT 'hourly' AS grain, c.outlet_id, CAST(c.period AS TIMESTAMP) AS period,
       CAST(c.n_versions AS BIGINT) AS n_versions, k.source_file AS kept_file, k.line_no AS kept_line,
       CAST(c.n_lines AS BIGINT) AS n_lines
FROM hourly_c c JOIN clean_hourly_kept k ON k.outlet_id = c.outlet_id AND k.date = c.period
UNION ALL
SELECT 'daily' AS grain, c.outlet_id, CAST(c.period AS TIMESTAMP) AS period,
       CAST(c.n_versions AS BIGINT) AS n_versions, k.source_file AS kept_file, k.line_no AS kept_line,
       CAST(c.n_lines AS BIGINT) AS n_lines
FROM daily_c c JOIN clean_daily_kept k ON k.outlet_id = c.outlet_id AND k.date = c.period
UNION ALL
SELECT 'weekly' AS grain, c.outlet_id, CAST(c.period AS TIMESTAMP) AS period,
       CAST(c.n_versions AS BIGINT) AS n_versions, k.source_file AS kept_file, k.line_no AS kept_line,
       CAST(c.n_lines AS BIGINT) AS n_lines
FROM weekly_c c JOIN clean_weekly_kept k ON k.outlet_id = c.outlet_id AND k.date = c.period
UNION ALL
SELECT 'monthly' AS grain, c.outlet_id, CAST(c.period AS TIMESTAMP) AS period,
       CAST(c.n_versions AS BIGINT) AS n_versions, k.source_file AS kept_file, k.line_no AS kept_line,
       CAST(c.n_lines AS BIGINT) AS n_lines
FROM monthly_c c JOIN clean_monthly_kept k ON k.outlet_id = c.outlet_id AND k.date = c.period
