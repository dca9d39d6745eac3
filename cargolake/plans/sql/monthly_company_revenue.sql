-- Bills and the packages that customers sent with them, per month and delivery company.
--@with express_bill_detail AS detail
, sent AS (
    SELECT l.express_bill_id, count(*) AS n, sum(CAST(p.amount AS DECIMAL(18, 2))) AS amount,
           sum(CAST(p.coupon_amount AS DECIMAL(18, 2))) AS coupon, sum(CAST(p.actual_amount AS DECIMAL(18, 2))) AS paid
    FROM (SELECT DISTINCT express_bill_id, pkg_id FROM tbl_consumer_sender_info) l JOIN tbl_express_package p ON p.id = l.pkg_id
    GROUP BY l.express_bill_id
)
SELECT strftime(d.cdt, '%Y-%m') AS month, d.company_name, count(*) AS bills, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS packages,
       coalesce(sum(s.amount), 0) AS list_amount, coalesce(sum(s.coupon), 0) AS discount, coalesce(sum(s.paid), 0) AS revenue
FROM detail d LEFT JOIN sent s ON s.express_bill_id = d.id
WHERE d.cdt IS NOT NULL
GROUP BY 1, 2
