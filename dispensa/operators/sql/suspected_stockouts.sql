-- Runs of zero units per outlet and category, from the lines that cleaning keeps.
kept AS (
  SELECT * FROM daily_lines WHERE period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY outlet_id, period ORDER BY received_at NULLS LAST, source_file, line_no) = 1
),
cells AS (
  UNPIVOT (SELECT outlet_id, period AS date, A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC FROM kept)
  ON A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC INTO NAME atc_code VALUE units
),
facts AS (
  SELECT l.outlet_id, l.date, l.atc_code, l.units, c.units IS NULL OR isnan(c.units) AS missing
  FROM sales_long l LEFT JOIN cells c USING (outlet_id, date, atc_code)
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY outlet_id, atc_code ORDER BY date)
          - row_number() OVER (PARTITION BY outlet_id, atc_code, units = 0 ORDER BY date) AS run
  FROM facts
),
sums AS (
  SELECT outlet_id, atc_code, sum(units) AS all_units, count(*) AS all_facts FROM facts GROUP BY ALL
)
SELECT r.outlet_id, r.atc_code, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS days,
       CAST(count(*) FILTER (WHERE missing) AS INTEGER) AS missing_days,
       count(*) * any_value(all_units) / (any_value(all_facts) - count(*)) AS expected_units
FROM runs r JOIN sums s ON s.outlet_id = r.outlet_id AND s.atc_code = r.atc_code
WHERE units = 0
GROUP BY r.outlet_id, r.atc_code, run
HAVING count(*) >= 2 AND any_value(all_facts) > count(*) AND count(*) * any_value(all_units) / (any_value(all_facts) - count(*)) >= 5
