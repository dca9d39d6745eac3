-- All days of the months in use with the bills and waybills created on them.
, created AS (
    SELECT CAST(cdt AS DATE) AS day, 1 AS bill FROM tbl_express_bill WHERE cdt IS NOT NULL
    UNION ALL SELECT CAST(cdt AS DATE), 0 FROM tbl_waybill WHERE cdt IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(day)), last_day(max(day)), INTERVAL 1 DAY)) AS DATE) AS day FROM created
), counted AS (
    SELECT d.day, count(c.bill) FILTER (c.bill = 1) AS bills, count(c.bill) FILTER (c.bill = 0) AS waybills
    FROM days d LEFT JOIN created c ON c.day = d.day GROUP BY d.day
)
SELECT day, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(weekofyear(day) AS INTEGER) AS iso_week, CAST(isodow(day) AS INTEGER) AS weekday,
       CAST(date_trunc('week', day) AS DATE) AS week_start, last_day(day) AS month_end, CAST(quarter(day) AS INTEGER) AS quarter,
       ((year(day) % 4 = 0 AND year(day) % 100 <> 0) OR year(day) % 400 = 0) AS is_leap_year, bills, waybills,
       CAST(sum(bills) OVER (PARTITION BY date_trunc('month', day) ORDER BY day) AS BIGINT) AS bills_month_to_date,
       lag(bills, 7) OVER (ORDER BY day) AS bills_week_earlier
FROM counted
