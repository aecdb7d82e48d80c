c AS (SELECT atc_code, sum(units) AS units FROM sales_long GROUP BY atc_code)
SELECT (SELECT sum(units) FROM sales_long) AS total_units,
       (SELECT CAST(count(DISTINCT atc_code) AS BIGINT) FROM atc_categories) AS n_categories,
       (SELECT min(date) FROM sales_long) AS first_date,
       (SELECT max(date) FROM sales_long) AS last_date,
       (SELECT max(c.units) FROM c JOIN atc_categories USING (atc_code))
         / NULLIF((SELECT sum(units) FROM sales_long), 0) AS top_share,
       (SELECT CAST(count(*) AS BIGINT) FROM sales_long) AS fact_rows,
       (SELECT CAST(count(DISTINCT year) AS BIGINT) FROM sales_long) AS n_years
