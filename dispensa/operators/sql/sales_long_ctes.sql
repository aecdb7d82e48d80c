-- Shared CTEs: file arrival order, the four cleaned grains and the long fact.
arrivals AS (
  SELECT source_file, min(received_at) AS received_at FROM export_files GROUP BY source_file
),
hourly_lines AS (
  SELECT r.*, a.received_at,
         CASE WHEN regexp_full_match(r.datum, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(r.datum, '%m/%d/%Y %H:%M') END AS period
  FROM raw_hourly r LEFT JOIN arrivals a USING (source_file)
),
clean_hourly_kept AS (
  SELECT outlet_id, period AS date,
         CASE WHEN isnan(A02BC) THEN 0.0 ELSE coalesce(A02BC, 0.0) END AS A02BC,
         CASE WHEN isnan(A10BA) THEN 0.0 ELSE coalesce(A10BA, 0.0) END AS A10BA,
         CASE WHEN isnan(C07AB) THEN 0.0 ELSE coalesce(C07AB, 0.0) END AS C07AB,
         CASE WHEN isnan(C09AA) THEN 0.0 ELSE coalesce(C09AA, 0.0) END AS C09AA,
         CASE WHEN isnan(C10AA) THEN 0.0 ELSE coalesce(C10AA, 0.0) END AS C10AA,
         CASE WHEN isnan(J01CA) THEN 0.0 ELSE coalesce(J01CA, 0.0) END AS J01CA,
         CASE WHEN isnan(N02BB) THEN 0.0 ELSE coalesce(N02BB, 0.0) END AS N02BB,
         CASE WHEN isnan(N06AB) THEN 0.0 ELSE coalesce(N06AB, 0.0) END AS N06AB,
         CASE WHEN isnan(R05CB) THEN 0.0 ELSE coalesce(R05CB, 0.0) END AS R05CB,
         CASE WHEN isnan(D07AC) THEN 0.0 ELSE coalesce(D07AC, 0.0) END AS D07AC,
         sent_hour AS Hour, weekday_name AS weekday, CAST(year(period) AS INTEGER) AS year,
         CAST(month(period) AS INTEGER) AS month,
         strftime(period, '%b') AS month_name,
         CAST(quarter(period) AS INTEGER) AS quarter,
         source_file, line_no, received_at
  FROM hourly_lines
  WHERE period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY outlet_id, period
                             ORDER BY received_at NULLS LAST, source_file, line_no) = 1
),
clean_hourly AS (
  SELECT * EXCLUDE (source_file, line_no, received_at) FROM clean_hourly_kept
),
daily_lines AS (
  SELECT r.*, a.received_at,
         CASE WHEN regexp_full_match(r.datum, '\d{1,2}/\d{1,2}/\d{4}')
              THEN try_strptime(r.datum, '%m/%d/%Y')::DATE END AS period
  FROM raw_daily r LEFT JOIN arrivals a USING (source_file)
),
clean_daily_kept AS (
  SELECT outlet_id, period AS date,
         CASE WHEN isnan(A02BC) THEN 0.0 ELSE coalesce(A02BC, 0.0) END AS A02BC,
         CASE WHEN isnan(A10BA) THEN 0.0 ELSE coalesce(A10BA, 0.0) END AS A10BA,
         CASE WHEN isnan(C07AB) THEN 0.0 ELSE coalesce(C07AB, 0.0) END AS C07AB,
         CASE WHEN isnan(C09AA) THEN 0.0 ELSE coalesce(C09AA, 0.0) END AS C09AA,
         CASE WHEN isnan(C10AA) THEN 0.0 ELSE coalesce(C10AA, 0.0) END AS C10AA,
         CASE WHEN isnan(J01CA) THEN 0.0 ELSE coalesce(J01CA, 0.0) END AS J01CA,
         CASE WHEN isnan(N02BB) THEN 0.0 ELSE coalesce(N02BB, 0.0) END AS N02BB,
         CASE WHEN isnan(N06AB) THEN 0.0 ELSE coalesce(N06AB, 0.0) END AS N06AB,
         CASE WHEN isnan(R05CB) THEN 0.0 ELSE coalesce(R05CB, 0.0) END AS R05CB,
         CASE WHEN isnan(D07AC) THEN 0.0 ELSE coalesce(D07AC, 0.0) END AS D07AC,
         weekday_name AS weekday, CAST(year(period) AS INTEGER) AS year,
         CAST(month(period) AS INTEGER) AS month,
         strftime(period, '%b') AS month_name,
         CAST(quarter(period) AS INTEGER) AS quarter,
         source_file, line_no, received_at
  FROM daily_lines
  WHERE period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY outlet_id, period
                             ORDER BY received_at NULLS LAST, source_file, line_no) = 1
),
clean_daily AS (
  SELECT * EXCLUDE (source_file, line_no, received_at) FROM clean_daily_kept
),
weekly_lines AS (
  SELECT r.*, a.received_at,
         CASE WHEN regexp_full_match(r.datum, '\d{1,2}/\d{1,2}/\d{4}')
              THEN try_strptime(r.datum, '%m/%d/%Y')::DATE END AS period
  FROM raw_weekly r LEFT JOIN arrivals a USING (source_file)
),
clean_weekly_kept AS (
  SELECT outlet_id, period AS date,
         CASE WHEN isnan(A02BC) THEN 0.0 ELSE coalesce(A02BC, 0.0) END AS A02BC,
         CASE WHEN isnan(A10BA) THEN 0.0 ELSE coalesce(A10BA, 0.0) END AS A10BA,
         CASE WHEN isnan(C07AB) THEN 0.0 ELSE coalesce(C07AB, 0.0) END AS C07AB,
         CASE WHEN isnan(C09AA) THEN 0.0 ELSE coalesce(C09AA, 0.0) END AS C09AA,
         CASE WHEN isnan(C10AA) THEN 0.0 ELSE coalesce(C10AA, 0.0) END AS C10AA,
         CASE WHEN isnan(J01CA) THEN 0.0 ELSE coalesce(J01CA, 0.0) END AS J01CA,
         CASE WHEN isnan(N02BB) THEN 0.0 ELSE coalesce(N02BB, 0.0) END AS N02BB,
         CASE WHEN isnan(N06AB) THEN 0.0 ELSE coalesce(N06AB, 0.0) END AS N06AB,
         CASE WHEN isnan(R05CB) THEN 0.0 ELSE coalesce(R05CB, 0.0) END AS R05CB,
         CASE WHEN isnan(D07AC) THEN 0.0 ELSE coalesce(D07AC, 0.0) END AS D07AC,
         CAST(year(period) AS INTEGER) AS year,
         CAST(month(period) AS INTEGER) AS month,
         strftime(period, '%b') AS month_name,
         CAST(quarter(period) AS INTEGER) AS quarter,
         source_file, line_no, received_at
  FROM weekly_lines
  WHERE period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY outlet_id, period
                             ORDER BY received_at NULLS LAST, source_file, line_no) = 1
),
clean_weekly AS (
  SELECT * EXCLUDE (source_file, line_no, received_at) FROM clean_weekly_kept
),
monthly_lines AS (
  SELECT r.*, a.received_at,
         CASE WHEN regexp_full_match(r.datum, '\d{4}-\d{1,2}-\d{1,2}')
              THEN try_strptime(r.datum, '%Y-%m-%d')::DATE END AS period
  FROM raw_monthly r LEFT JOIN arrivals a USING (source_file)
),
clean_monthly_kept AS (
  SELECT outlet_id, period AS date,
         CASE WHEN isnan(A02BC) THEN 0.0 ELSE coalesce(A02BC, 0.0) END AS A02BC,
         CASE WHEN isnan(A10BA) THEN 0.0 ELSE coalesce(A10BA, 0.0) END AS A10BA,
         CASE WHEN isnan(C07AB) THEN 0.0 ELSE coalesce(C07AB, 0.0) END AS C07AB,
         CASE WHEN isnan(C09AA) THEN 0.0 ELSE coalesce(C09AA, 0.0) END AS C09AA,
         CASE WHEN isnan(C10AA) THEN 0.0 ELSE coalesce(C10AA, 0.0) END AS C10AA,
         CASE WHEN isnan(J01CA) THEN 0.0 ELSE coalesce(J01CA, 0.0) END AS J01CA,
         CASE WHEN isnan(N02BB) THEN 0.0 ELSE coalesce(N02BB, 0.0) END AS N02BB,
         CASE WHEN isnan(N06AB) THEN 0.0 ELSE coalesce(N06AB, 0.0) END AS N06AB,
         CASE WHEN isnan(R05CB) THEN 0.0 ELSE coalesce(R05CB, 0.0) END AS R05CB,
         CASE WHEN isnan(D07AC) THEN 0.0 ELSE coalesce(D07AC, 0.0) END AS D07AC,
         CAST(year(period) AS INTEGER) AS year,
         CAST(month(period) AS INTEGER) AS month,
         strftime(period, '%b') AS month_name,
         CAST(quarter(period) AS INTEGER) AS quarter,
         source_file, line_no, received_at
  FROM monthly_lines
  WHERE period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY outlet_id, period
                             ORDER BY received_at NULLS LAST, source_file, line_no) = 1
),
clean_monthly AS (
  SELECT * EXCLUDE (source_file, line_no, received_at) FROM clean_monthly_kept
),
sales_long AS (
  SELECT outlet_id, date, atc_code, units,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
  FROM (UNPIVOT (SELECT outlet_id, date, A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC FROM clean_daily)
        ON A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC INTO NAME atc_code VALUE units)
)
