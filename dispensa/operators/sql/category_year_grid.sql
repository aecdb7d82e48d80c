t AS (SELECT atc_code, year, sum(units) AS units FROM sales_long WHERE month <= 10 GROUP BY atc_code, year)
SELECT atc_code,
       max(units) FILTER (WHERE year = 2016) AS "2016",
       max(units) FILTER (WHERE year = 2017) AS "2017",
       max(units) FILTER (WHERE year = 2018) AS "2018",
       max(units) FILTER (WHERE year = 2019) AS "2019",
       max(units) FILTER (WHERE year = 2020) AS "2020",
       max(units) FILTER (WHERE year = 2021) AS "2021"
FROM t GROUP BY atc_code
