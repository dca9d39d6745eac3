-- One KPI row for as_of = 2026-07-01 over the customer detail rows.
--@with customer_detail AS kpi_c
, kpi_d AS (
    SELECT CAST(last_sender_cdt AS DATE) AS l, CAST(reg_dt AS DATE) AS g, first_sender_id, total_amount, total_count
    FROM kpi_c
)
SELECT '20260701' AS id,
       CAST(count(*) AS BIGINT) AS customer_count,
       CAST(count(*) FILTER (WHERE g = DATE '2026-06-30') AS BIGINT) AS addition_customer_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE DATE '2026-07-01' - l <= 180) / count(*) END AS preserve_rate,
       CAST(count(*) FILTER (WHERE l >= DATE '2026-06-21') AS BIGINT) AS active_customer_count,
       CAST(count(*) FILTER (WHERE g >= DATE '2026-07-01' AND g < DATE '2026-07-01') AS BIGINT) AS month_of_new_customer_count,
       CAST(count(*) FILTER (WHERE l >= DATE '2026-01-02' AND l < DATE '2026-04-02') AS BIGINT) AS sleep_customer_count,
       CAST(count(*) FILTER (WHERE l < DATE '2025-10-04') AS BIGINT) AS lose_customer_count,
       CAST(count(*) FILTER (WHERE first_sender_id IS NOT NULL) AS BIGINT) AS customer_bill_count,
       CAST(sum(total_amount) FILTER (WHERE first_sender_id IS NOT NULL) AS DOUBLE)
           / NULLIF(CAST(sum(total_count) FILTER (WHERE first_sender_id IS NOT NULL) AS DOUBLE), 0) AS customer_avg_amount,
       CAST(sum(total_count) FILTER (WHERE first_sender_id IS NOT NULL) AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE first_sender_id IS NOT NULL), 0) AS avg_customer_bill_count
FROM kpi_d
