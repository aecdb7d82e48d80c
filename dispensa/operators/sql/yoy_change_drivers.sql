reported AS (
  SELECT DISTINCT outlet_id, year, month, day(date) AS day FROM sales_long
), latest AS (
  SELECT year(MAX(date)) AS year, strftime(MAX(date), '%m%d') AS day FROM sales_long
), this_year AS (
  SELECT atc_code, s.year, SUM(units) FILTER (WHERE r.year IS NOT NULL) AS same_units, SUM(units) FILTER (WHERE r.year IS NULL) AS gained_units
  FROM sales_long s LEFT JOIN reported r ON r.outlet_id = s.outlet_id AND r.year = s.year - 1 AND r.month = s.month AND r.day = day(s.date)
  WHERE s.month <= 10 GROUP BY atc_code, s.year
), marked AS (
  SELECT atc_code, CAST(s.year + 1 AS INTEGER) AS year, units, r.year IS NOT NULL AS same, s.year + 1 = latest.year AND strftime(s.date, '%m%d') > latest.day AS pending
  FROM latest, sales_long s LEFT JOIN reported r ON r.outlet_id = s.outlet_id AND r.year = s.year + 1 AND r.month = s.month AND r.day = day(s.date)
  WHERE s.month <= 10
), year_before AS (
  SELECT atc_code, year, SUM(units) FILTER (WHERE same) AS prev_same_units, SUM(units) FILTER (WHERE NOT same AND NOT pending) AS lost_units,
         SUM(units) FILTER (WHERE NOT same AND pending) AS pending_units
  FROM marked GROUP BY atc_code, year
)
SELECT atc_code, year, coalesce(same_units, 0) AS same_units, coalesce(prev_same_units, 0) AS prev_same_units, coalesce(gained_units, 0) AS gained_units,
       coalesce(lost_units, 0) AS lost_units, coalesce(pending_units, 0) AS pending_units,
       100 * (coalesce(same_units, 0) - prev_same_units) / NULLIF(prev_same_units, 0) AS same_pct
FROM this_year JOIN year_before USING (atc_code, year)
