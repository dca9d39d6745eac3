-- Calendar attributes of every day on which a current express bill was created.
, cal AS (SELECT DISTINCT CAST(cdt AS DATE) AS day FROM tbl_express_bill WHERE cdt IS NOT NULL)
SELECT day,
       CAST(date_trunc('week', day) AS DATE) AS week_start,
       CAST(date_trunc('week', day) AS DATE) + 6 AS week_end,
       CAST(weekofyear(day) AS INTEGER) AS iso_week,
       CAST(date_trunc('month', day) AS DATE) AS month_start,
       last_day(day) AS month_end,
       CAST(date_trunc('quarter', day) AS DATE) AS quarter_start,
       CAST(date_trunc('year', day) AS DATE) AS year_start,
       CAST(isodow(day) AS INTEGER) AS weekday,
       CAST(date_trunc('month', day) - INTERVAL 1 MONTH AS DATE) AS previous_month_start,
       CAST(date_trunc('week', day) AS DATE) - 7 AS previous_week_start,
       ((year(day) % 4 = 0 AND year(day) % 100 <> 0) OR year(day) % 400 = 0) AS leap_year
FROM cal
