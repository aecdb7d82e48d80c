y AS (SELECT atc_code, year, sum(units) AS ytd FROM sales_long WHERE month <= 10 GROUP BY atc_code, year),
n AS (SELECT d.drug_name, y.year, y.ytd, lag(y.ytd) OVER (PARTITION BY y.atc_code ORDER BY y.year) AS prev
      FROM y JOIN atc_categories d USING (atc_code)),
g AS (SELECT drug_name, year, 100.0 * (ytd - prev) / NULLIF(prev, 0) AS pct FROM n WHERE prev IS NOT NULL),
b AS (SELECT drug_name, year, pct,
             sum(CASE WHEN pct < 0 THEN 0 ELSE 1 END) OVER (PARTITION BY drug_name ORDER BY year DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS breaks
      FROM g)
SELECT drug_name, CAST(count(*) AS BIGINT) AS n_years,
       CAST(count(*) FILTER (WHERE pct < 0) AS BIGINT) AS n_down,
       CAST(count(*) FILTER (WHERE breaks = 0) AS INTEGER) AS closing_streak,
       min(pct) AS min_pct, max(pct) AS max_pct
FROM b GROUP BY drug_name
