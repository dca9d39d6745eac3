-- Customers by the month of their first shipment, in every month since.
, shipment AS (
    SELECT s.ciid, date_trunc('month', p.cdt) AS month, CAST(p.actual_amount AS DECIMAL(18, 2)) AS paid
    FROM tbl_consumer_sender_info s JOIN tbl_express_package p ON p.id = s.pkg_id
    WHERE s.ciid IS NOT NULL AND p.cdt IS NOT NULL
), first_month AS (
    SELECT ciid, min(month) AS cohort FROM shipment GROUP BY ciid
), cohorts AS (
    SELECT cohort, count(*) AS customers FROM first_month GROUP BY cohort
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM shipment
), used AS (
    SELECT f.cohort, s.month, count(DISTINCT s.ciid) AS active, count(*) AS shipments, sum(s.paid) AS revenue
    FROM shipment s JOIN first_month f USING (ciid) GROUP BY f.cohort, s.month
)
SELECT strftime(c.cohort, '%Y-%m') AS cohort, strftime(m.month, '%Y-%m') AS month,
       CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS age, c.customers, coalesce(u.active, 0) AS active,
       coalesce(u.active, 0) / c.customers AS retention, coalesce(u.shipments, 0) AS shipments, coalesce(u.revenue, 0) AS revenue
FROM cohorts c JOIN months m ON m.month >= c.cohort LEFT JOIN used u ON u.cohort = c.cohort AND u.month = m.month
