y AS (SELECT atc_code, year, sum(units) AS ytd FROM sales_long WHERE month <= 10 GROUP BY atc_code, year),
n AS (SELECT y.year, y.ytd, lag(y.ytd) OVER (PARTITION BY y.atc_code ORDER BY y.year) AS prev
      FROM y JOIN atc_categories d USING (atc_code)),
g AS (SELECT year, 100.0 * (ytd - prev) / NULLIF(prev, 0) AS pct FROM n WHERE prev IS NOT NULL)
SELECT CAST(year AS INTEGER) AS year, CAST(count(*) FILTER (WHERE pct < 0) AS BIGINT) AS n_down,
       CAST(count(pct) AS BIGINT) AS n_categories
FROM g GROUP BY year
