per_outlet AS (
  SELECT outlet_id, atc_code, SUM(CASE WHEN units > 0 THEN units ELSE 0 END) AS sold_units,
         SUM(CASE WHEN units < 0 THEN -units ELSE 0 END) AS returned_units, COUNT(*) FILTER (WHERE units < 0) AS return_days
  FROM sales_long GROUP BY outlet_id, atc_code
), per_category AS (
  SELECT atc_code, SUM(returned_units) / NULLIF(SUM(sold_units), 0) AS category_rate FROM per_outlet GROUP BY atc_code
)
SELECT outlet_id, atc_code, sold_units, returned_units, return_days, returned_units / NULLIF(sold_units, 0) AS return_rate,
       category_rate, returned_units / NULLIF(sold_units, 0) / NULLIF(category_rate, 0) AS times_category
FROM per_outlet JOIN per_category USING (atc_code)
