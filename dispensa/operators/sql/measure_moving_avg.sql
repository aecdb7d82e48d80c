m AS (SELECT year * 12 + month - 1 AS idx, sum(units) AS units FROM sales_long GROUP BY 1),
b AS (SELECT min(idx) AS lo, max(idx) AS hi FROM m),
spine AS (SELECT i AS idx FROM b, range(b.lo, b.hi + 1) r(i))
SELECT CAST(floor(s.idx / 12) AS INTEGER) AS year, CAST(s.idx % 12 + 1 AS INTEGER) AS month,
       (SELECT avg(units) FROM m WHERE m.idx BETWEEN s.idx - 2 AND s.idx) AS mov_avg_3m
FROM spine s
