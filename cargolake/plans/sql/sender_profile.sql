-- Per sending customer over current sender-info rows joined to their packages.
SELECT s.ciid, min(s.id) AS first_sender_id, max(s.id) AS last_sender_id, min(p.cdt) AS first_sender_cdt,
       max(p.cdt) AS last_sender_cdt, count(*) AS total_count,
       CAST(sum(CAST(p.actual_amount AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_amount
FROM tbl_consumer_sender_info s
LEFT JOIN tbl_express_package p ON s.pkg_id = p.id
WHERE s.ciid IS NOT NULL
GROUP BY s.ciid
