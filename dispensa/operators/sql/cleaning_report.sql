hourly_v AS (
  SELECT outlet_id, period, CASE WHEN isnan(A02BC) THEN 0.0 ELSE coalesce(A02BC, 0.0) END AS A02BC, CASE WHEN isnan(A10BA) THEN 0.0 ELSE coalesce(A10BA, 0.0) END AS A10BA, CASE WHEN isnan(C07AB) THEN 0.0 ELSE coalesce(C07AB, 0.0) END AS C07AB, CASE WHEN isnan(C09AA) THEN 0.0 ELSE coalesce(C09AA, 0.0) END AS C09AA, CASE WHEN isnan(C10AA) THEN 0.0 ELSE coalesce(C10AA, 0.0) END AS C10AA, CASE WHEN isnan(J01CA) THEN 0.0 ELSE coalesce(J01CA, 0.0) END AS J01CA, CASE WHEN isnan(N02BB) THEN 0.0 ELSE coalesce(N02BB, 0.0) END AS N02BB, CASE WHEN isnan(N06AB) THEN 0.0 ELSE coalesce(N06AB, 0.0) END AS N06AB, CASE WHEN isnan(R05CB) THEN 0.0 ELSE coalesce(R05CB, 0.0) END AS R05CB, CASE WHEN isnan(D07AC) THEN 0.0 ELSE coalesce(D07AC, 0.0) END AS D07AC, sent_hour AS Hour, weekday_name AS weekday, CAST(A02BC IS NULL OR isnan(A02BC) AS INTEGER) + CAST(A10BA IS NULL OR isnan(A10BA) AS INTEGER) + CAST(C07AB IS NULL OR isnan(C07AB) AS INTEGER) + CAST(C09AA IS NULL OR isnan(C09AA) AS INTEGER) + CAST(C10AA IS NULL OR isnan(C10AA) AS INTEGER) + CAST(J01CA IS NULL OR isnan(J01CA) AS INTEGER) + CAST(N02BB IS NULL OR isnan(N02BB) AS INTEGER) + CAST(N06AB IS NULL OR isnan(N06AB) AS INTEGER) + CAST(R05CB IS NULL OR isnan(R05CB) AS INTEGER) + CAST(D07AC IS NULL OR isnan(D07AC) AS INTEGER) AS missing FROM hourly_lines
),
hourly_r AS (
  SELECT 'hourly' AS grain,
         CAST((SELECT count(*) FROM hourly_lines) AS BIGINT) AS rows_in,
         CAST((SELECT count(*) FROM hourly_lines WHERE period IS NULL) AS BIGINT) AS rows_quarantined,
         CAST((SELECT coalesce(sum(missing), 0) FROM hourly_v WHERE period IS NOT NULL) AS BIGINT) AS cells_filled,
         CAST((SELECT count(*) FROM hourly_v WHERE period IS NOT NULL)
              - (SELECT count(*) FROM (SELECT DISTINCT outlet_id, period, A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC, Hour, weekday FROM hourly_v WHERE period IS NOT NULL)) AS BIGINT) AS dupe_rows,
         CAST((SELECT count(*) FROM (SELECT DISTINCT outlet_id, period, A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC, Hour, weekday FROM hourly_v WHERE period IS NOT NULL))
              - (SELECT count(*) FROM (SELECT DISTINCT outlet_id, period FROM hourly_v WHERE period IS NOT NULL)) AS BIGINT) AS dupe_dates,
         CAST((SELECT count(*) FROM (SELECT DISTINCT outlet_id, period FROM hourly_v WHERE period IS NOT NULL)) AS BIGINT) AS rows_out
),
daily_v AS (
  SELECT outlet_id, period, CASE WHEN isnan(A02BC) THEN 0.0 ELSE coalesce(A02BC, 0.0) END AS A02BC, CASE WHEN isnan(A10BA) THEN 0.0 ELSE coalesce(A10BA, 0.0) END AS A10BA, CASE WHEN isnan(C07AB) THEN 0.0 ELSE coalesce(C07AB, 0.0) END AS C07AB, CASE WHEN isnan(C09AA) THEN 0.0 ELSE coalesce(C09AA, 0.0) END AS C09AA, CASE WHEN isnan(C10AA) THEN 0.0 ELSE coalesce(C10AA, 0.0) END AS C10AA, CASE WHEN isnan(J01CA) THEN 0.0 ELSE coalesce(J01CA, 0.0) END AS J01CA, CASE WHEN isnan(N02BB) THEN 0.0 ELSE coalesce(N02BB, 0.0) END AS N02BB, CASE WHEN isnan(N06AB) THEN 0.0 ELSE coalesce(N06AB, 0.0) END AS N06AB, CASE WHEN isnan(R05CB) THEN 0.0 ELSE coalesce(R05CB, 0.0) END AS R05CB, CASE WHEN isnan(D07AC) THEN 0.0 ELSE coalesce(D07AC, 0.0) END AS D07AC, weekday_name AS weekday, CAST(A02BC IS NULL OR isnan(A02BC) AS INTEGER) + CAST(A10BA IS NULL OR isnan(A10BA) AS INTEGER) + CAST(C07AB IS NULL OR isnan(C07AB) AS INTEGER) + CAST(C09AA IS NULL OR isnan(C09AA) AS INTEGER) + CAST(C10AA IS NULL OR isnan(C10AA) AS INTEGER) + CAST(J01CA IS NULL OR isnan(J01CA) AS INTEGER) + CAST(N02BB IS NULL OR isnan(N02BB) AS INTEGER) + CAST(N06AB IS NULL OR isnan(N06AB) AS INTEGER) + CAST(R05CB IS NULL OR isnan(R05CB) AS INTEGER) + CAST(D07AC IS NULL OR isnan(D07AC) AS INTEGER) AS missing FROM daily_lines
),
daily_r AS (
  SELECT 'daily' AS grain,
         CAST((SELECT count(*) FROM daily_lines) AS BIGINT) AS rows_in,
         CAST((SELECT count(*) FROM daily_lines WHERE period IS NULL) AS BIGINT) AS rows_quarantined,
         CAST((SELECT coalesce(sum(missing), 0) FROM daily_v WHERE period IS NOT NULL) AS BIGINT) AS cells_filled,
         CAST((SELECT count(*) FROM daily_v WHERE period IS NOT NULL)
              - (SELECT count(*) FROM (SELECT DISTINCT outlet_id, period, A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC, weekday FROM daily_v WHERE period IS NOT NULL)) AS BIGINT) AS dupe_rows,
         CAST((SELECT count(*) FROM (SELECT DISTINCT outlet_id, period, A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC, weekday FROM daily_v WHERE period IS NOT NULL))
              - (SELECT count(*) FROM (SELECT DISTINCT outlet_id, period FROM daily_v WHERE period IS NOT NULL)) AS BIGINT) AS dupe_dates,
         CAST((SELECT count(*) FROM (SELECT DISTINCT outlet_id, period FROM daily_v WHERE period IS NOT NULL)) AS BIGINT) AS rows_out
),
weekly_v AS (
  SELECT outlet_id, period, CASE WHEN isnan(A02BC) THEN 0.0 ELSE coalesce(A02BC, 0.0) END AS A02BC, CASE WHEN isnan(A10BA) THEN 0.0 ELSE coalesce(A10BA, 0.0) END AS A10BA, CASE WHEN isnan(C07AB) THEN 0.0 ELSE coalesce(C07AB, 0.0) END AS C07AB, CASE WHEN isnan(C09AA) THEN 0.0 ELSE coalesce(C09AA, 0.0) END AS C09AA, CASE WHEN isnan(C10AA) THEN 0.0 ELSE coalesce(C10AA, 0.0) END AS C10AA, CASE WHEN isnan(J01CA) THEN 0.0 ELSE coalesce(J01CA, 0.0) END AS J01CA, CASE WHEN isnan(N02BB) THEN 0.0 ELSE coalesce(N02BB, 0.0) END AS N02BB, CASE WHEN isnan(N06AB) THEN 0.0 ELSE coalesce(N06AB, 0.0) END AS N06AB, CASE WHEN isnan(R05CB) THEN 0.0 ELSE coalesce(R05CB, 0.0) END AS R05CB, CASE WHEN isnan(D07AC) THEN 0.0 ELSE coalesce(D07AC, 0.0) END AS D07AC, CAST(A02BC IS NULL OR isnan(A02BC) AS INTEGER) + CAST(A10BA IS NULL OR isnan(A10BA) AS INTEGER) + CAST(C07AB IS NULL OR isnan(C07AB) AS INTEGER) + CAST(C09AA IS NULL OR isnan(C09AA) AS INTEGER) + CAST(C10AA IS NULL OR isnan(C10AA) AS INTEGER) + CAST(J01CA IS NULL OR isnan(J01CA) AS INTEGER) + CAST(N02BB IS NULL OR isnan(N02BB) AS INTEGER) + CAST(N06AB IS NULL OR isnan(N06AB) AS INTEGER) + CAST(R05CB IS NULL OR isnan(R05CB) AS INTEGER) + CAST(D07AC IS NULL OR isnan(D07AC) AS INTEGER) AS missing FROM weekly_lines
),
weekly_r AS (
  SELECT 'weekly' AS grain,
         CAST((SELECT count(*) FROM weekly_lines) AS BIGINT) AS rows_in,
         CAST((SELECT count(*) FROM weekly_lines WHERE period IS NULL) AS BIGINT) AS rows_quarantined,
         CAST((SELECT coalesce(sum(missing), 0) FROM weekly_v WHERE period IS NOT NULL) AS BIGINT) AS cells_filled,
         CAST((SELECT count(*) FROM weekly_v WHERE period IS NOT NULL)
              - (SELECT count(*) FROM (SELECT DISTINCT outlet_id, period, A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC FROM weekly_v WHERE period IS NOT NULL)) AS BIGINT) AS dupe_rows,
         CAST((SELECT count(*) FROM (SELECT DISTINCT outlet_id, period, A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC FROM weekly_v WHERE period IS NOT NULL))
              - (SELECT count(*) FROM (SELECT DISTINCT outlet_id, period FROM weekly_v WHERE period IS NOT NULL)) AS BIGINT) AS dupe_dates,
         CAST((SELECT count(*) FROM (SELECT DISTINCT outlet_id, period FROM weekly_v WHERE period IS NOT NULL)) AS BIGINT) AS rows_out
),
monthly_v AS (
  SELECT outlet_id, period, CASE WHEN isnan(A02BC) THEN 0.0 ELSE coalesce(A02BC, 0.0) END AS A02BC, CASE WHEN isnan(A10BA) THEN 0.0 ELSE coalesce(A10BA, 0.0) END AS A10BA, CASE WHEN isnan(C07AB) THEN 0.0 ELSE coalesce(C07AB, 0.0) END AS C07AB, CASE WHEN isnan(C09AA) THEN 0.0 ELSE coalesce(C09AA, 0.0) END AS C09AA, CASE WHEN isnan(C10AA) THEN 0.0 ELSE coalesce(C10AA, 0.0) END AS C10AA, CASE WHEN isnan(J01CA) THEN 0.0 ELSE coalesce(J01CA, 0.0) END AS J01CA, CASE WHEN isnan(N02BB) THEN 0.0 ELSE coalesce(N02BB, 0.0) END AS N02BB, CASE WHEN isnan(N06AB) THEN 0.0 ELSE coalesce(N06AB, 0.0) END AS N06AB, CASE WHEN isnan(R05CB) THEN 0.0 ELSE coalesce(R05CB, 0.0) END AS R05CB, CASE WHEN isnan(D07AC) THEN 0.0 ELSE coalesce(D07AC, 0.0) END AS D07AC, CAST(A02BC IS NULL OR isnan(A02BC) AS INTEGER) + CAST(A10BA IS NULL OR isnan(A10BA) AS INTEGER) + CAST(C07AB IS NULL OR isnan(C07AB) AS INTEGER) + CAST(C09AA IS NULL OR isnan(C09AA) AS INTEGER) + CAST(C10AA IS NULL OR isnan(C10AA) AS INTEGER) + CAST(J01CA IS NULL OR isnan(J01CA) AS INTEGER) + CAST(N02BB IS NULL OR isnan(N02BB) AS INTEGER) + CAST(N06AB IS NULL OR isnan(N06AB) AS INTEGER) + CAST(R05CB IS NULL OR isnan(R05CB) AS INTEGER) + CAST(D07AC IS NULL OR isnan(D07AC) AS INTEGER) AS missing FROM monthly_lines
),
monthly_r AS (
  SELECT 'monthly' AS grain,
         CAST((SELECT count(*) FROM monthly_lines) AS BIGINT) AS rows_in,
         CAST((SELECT count(*) FROM monthly_lines WHERE period IS NULL) AS BIGINT) AS rows_quarantined,
         CAST((SELECT coalesce(sum(missing), 0) FROM monthly_v WHERE period IS NOT NULL) AS BIGINT) AS cells_filled,
         CAST((SELECT count(*) FROM monthly_v WHERE period IS NOT NULL)
              - (SELECT count(*) FROM (SELECT DISTINCT outlet_id, period, A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC FROM monthly_v WHERE period IS NOT NULL)) AS BIGINT) AS dupe_rows,
         CAST((SELECT count(*) FROM (SELECT DISTINCT outlet_id, period, A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC FROM monthly_v WHERE period IS NOT NULL))
              - (SELECT count(*) FROM (SELECT DISTINCT outlet_id, period FROM monthly_v WHERE period IS NOT NULL)) AS BIGINT) AS dupe_dates,
         CAST((SELECT count(*) FROM (SELECT DISTINCT outlet_id, period FROM monthly_v WHERE period IS NOT NULL)) AS BIGINT) AS rows_out
)
SELECT * FROM hourly_r UNION ALL SELECT * FROM daily_r UNION ALL SELECT * FROM weekly_r UNION ALL SELECT * FROM monthly_r
