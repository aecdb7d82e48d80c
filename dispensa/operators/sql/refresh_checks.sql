lines AS (
  SELECT 'hourly' AS grain, * FROM raw_hourly UNION ALL BY NAME SELECT 'daily' AS grain, * FROM raw_daily
  UNION ALL BY NAME SELECT 'weekly' AS grain, * FROM raw_weekly UNION ALL BY NAME SELECT 'monthly' AS grain, * FROM raw_monthly
), cells AS (
  SELECT grain, sender, atc_code, units IS NULL OR isnan(units) AS missing
  FROM lines UNPIVOT INCLUDE NULLS (units FOR atc_code IN (A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC))
)
SELECT grain, sender, atc_code, COUNT(*) AS lines, COUNT(*) FILTER (WHERE missing) AS missing,
       COUNT(*) FILTER (WHERE missing) / COUNT(*) AS missing_rate, COUNT(*) FILTER (WHERE missing) / COUNT(*) <= 0.05 AS passed
FROM cells GROUP BY grain, sender, atc_code
