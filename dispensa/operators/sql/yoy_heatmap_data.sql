totals AS (SELECT atc_code, sum(units) AS units FROM sales_long GROUP BY atc_code),
ranked AS (SELECT d.drug_name, CAST(rank() OVER (ORDER BY t.units DESC) AS INTEGER) AS sales_rank
           FROM totals t JOIN atc_categories d USING (atc_code)),
y AS (SELECT atc_code, year, sum(units) AS ytd FROM sales_long WHERE month <= 10 GROUP BY atc_code, year),
n AS (SELECT d.drug_name, y.year, y.ytd, lag(y.ytd) OVER (PARTITION BY y.atc_code ORDER BY y.year) AS prev
      FROM y JOIN atc_categories d USING (atc_code)),
g AS (SELECT drug_name, year,
             round((100.0 * (ytd - prev) / NULLIF(prev, 0))::DECIMAL(38, 9), 1)::DOUBLE AS pct
      FROM n WHERE prev IS NOT NULL)
SELECT r.drug_name, r.sales_rank,
       max(g.pct) FILTER (WHERE g.year = 2017) AS "2017",
       max(g.pct) FILTER (WHERE g.year = 2018) AS "2018",
       max(g.pct) FILTER (WHERE g.year = 2019) AS "2019",
       max(g.pct) FILTER (WHERE g.year = 2020) AS "2020",
       max(g.pct) FILTER (WHERE g.year = 2021) AS "2021"
FROM ranked r LEFT JOIN g USING (drug_name) GROUP BY r.drug_name, r.sales_rank
