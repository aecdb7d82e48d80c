b AS (SELECT min(date) AS lo, max(date) AS hi FROM sales_long),
days AS (SELECT CAST(d AS DATE) AS d FROM b,
         range(make_date(year(b.lo), 1, 1), make_date(year(b.hi), 12, 31) + 1, INTERVAL 1 DAY) r(d))
SELECT d AS "Date", CAST(year(d) AS INTEGER) AS "Year", CAST(quarter(d) AS INTEGER) AS "Quarter",
       'Q' || quarter(d) || ' ' || year(d) AS "QuarterLabel", CAST(month(d) AS INTEGER) AS "Month",
       monthname(d) AS "MonthName", strftime(d, '%b') AS "MonthShort", strftime(d, '%Y-%m') AS "YearMonth",
       CAST(day(d) AS INTEGER) AS "Day", CAST(isodow(d) AS INTEGER) AS "Weekday", dayname(d) AS "WeekdayName",
       isodow(d) IN (6, 7) AS "IsWeekend"
FROM days
