m AS (SELECT year, month, sum(units) AS units FROM sales_long GROUP BY year, month),
b AS (SELECT min(year) AS lo, max(year) AS hi FROM sales_long),
cal AS (SELECT y AS year, mo AS month FROM b, range(b.lo, b.hi + 1) r(y), range(1, 13) q(mo))
SELECT CAST(c.year AS INTEGER) AS year, CAST(c.month AS INTEGER) AS month, m.units, p.units AS prior_year_units
FROM cal c LEFT JOIN m ON m.year = c.year AND m.month = c.month
LEFT JOIN m p ON p.year = c.year - 1 AND p.month = c.month
WHERE c.year = 2020
