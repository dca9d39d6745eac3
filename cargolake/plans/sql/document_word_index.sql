-- Every word of every text column of current bills and waybills, with how often it stands there.
, texts AS (
    SELECT 'tbl_express_bill' AS table_name, 'express_number' AS field, id, express_number AS text FROM tbl_express_bill
    UNION ALL SELECT 'tbl_express_bill' AS table_name, 'remark' AS field, id, remark AS text FROM tbl_express_bill
    UNION ALL SELECT 'tbl_waybill' AS table_name, 'express_bill_number' AS field, id, express_bill_number AS text FROM tbl_waybill
    UNION ALL SELECT 'tbl_waybill' AS table_name, 'waybill_number' AS field, id, waybill_number AS text FROM tbl_waybill
    UNION ALL SELECT 'tbl_waybill' AS table_name, 'pkg_number' AS field, id, pkg_number AS text FROM tbl_waybill
    UNION ALL SELECT 'tbl_waybill' AS table_name, 'timeout_dt' AS field, id, timeout_dt AS text FROM tbl_waybill
    UNION ALL SELECT 'tbl_waybill' AS table_name, 'delivery_customer_name' AS field, id, delivery_customer_name AS text FROM tbl_waybill
    UNION ALL SELECT 'tbl_waybill' AS table_name, 'delivery_addr' AS field, id, delivery_addr AS text FROM tbl_waybill
    UNION ALL SELECT 'tbl_waybill' AS table_name, 'delivery_mobile' AS field, id, delivery_mobile AS text FROM tbl_waybill
    UNION ALL SELECT 'tbl_waybill' AS table_name, 'delivery_tel' AS field, id, delivery_tel AS text FROM tbl_waybill
    UNION ALL SELECT 'tbl_waybill' AS table_name, 'receive_customer_name' AS field, id, receive_customer_name AS text FROM tbl_waybill
    UNION ALL SELECT 'tbl_waybill' AS table_name, 'receive_addr' AS field, id, receive_addr AS text FROM tbl_waybill
    UNION ALL SELECT 'tbl_waybill' AS table_name, 'receive_mobile' AS field, id, receive_mobile AS text FROM tbl_waybill
    UNION ALL SELECT 'tbl_waybill' AS table_name, 'receive_tel' AS field, id, receive_tel AS text FROM tbl_waybill
    UNION ALL SELECT 'tbl_waybill' AS table_name, 'remark' AS field, id, remark AS text FROM tbl_waybill
), found AS (
    SELECT table_name, field, id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+'))) AS word FROM texts
)
SELECT table_name, field, word, id, count(*) AS occurrences FROM found GROUP BY ALL
