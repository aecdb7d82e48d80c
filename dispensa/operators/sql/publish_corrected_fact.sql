corrected AS (
  SELECT * FROM daily_lines WHERE period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY outlet_id, period ORDER BY received_at DESC NULLS LAST, source_file DESC, line_no) = 1
), corrected_long AS (
  SELECT outlet_id, period AS date, atc_code, CASE WHEN isnan(units) THEN 0 ELSE coalesce(units, 0) END AS corrected_units, source_file AS corrected_by
  FROM corrected UNPIVOT INCLUDE NULLS (units FOR atc_code IN (A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC))
)
SELECT outlet_id, date, atc_code, units AS first_units, corrected_units, corrected_by
FROM sales_long JOIN corrected_long USING (outlet_id, date, atc_code) WHERE abs(units - corrected_units) > 0.001
