-- Express bills widened by left joins; to-many sides keep their greatest-id row per key.
, eb_addr_map AS (
    SELECT consumer_id, address_id FROM tbl_consumer_address_map WHERE consumer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY id DESC) = 1
)
, eb_pkg AS (
    SELECT pw_bill, pw_dot_id FROM tbl_pkg WHERE pw_bill IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pw_bill ORDER BY id DESC) = 1
)
, eb_dot_company AS (
    SELECT dot_id, company_id FROM tbl_company_dot_map WHERE dot_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dot_id ORDER BY id DESC) = 1
)
, eb_codes AS (
    SELECT type, TRY_CAST(code AS BIGINT) AS code_num, code, code_desc FROM tbl_codes
    WHERE TRY_CAST(code AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type, TRY_CAST(code AS BIGINT) ORDER BY id DESC) = 1
)
SELECT b.id, b.express_number, b.cid, c.name AS cname, a.detail_addr AS caddress, b.eid, co.name AS ename,
       d.id AS dot_id, d.dot_name, cp.company_name, b.order_channel_id, ch.code_desc AS order_channel_name,
       b.order_dt, TRY_CAST(te.code AS INTEGER) AS order_terminal_type, te.code_desc AS order_terminal_type_name,
       b.order_terminal_os_type, b.reserve_dt, b.is_collect_package_timeout, b.timeout_dt, c.type AS type,
       b.cdt, b.udt, b.remark, strftime(b.cdt, '%Y-%m-%d') AS day
FROM tbl_express_bill b
LEFT JOIN tbl_courier co ON b.eid = co.id
LEFT JOIN tbl_customer c ON b.cid = c.id
LEFT JOIN eb_addr_map am ON b.cid = am.consumer_id
LEFT JOIN tbl_address a ON am.address_id = a.id
LEFT JOIN eb_pkg p ON b.express_number = p.pw_bill
LEFT JOIN tbl_dot d ON p.pw_dot_id = d.id
LEFT JOIN eb_dot_company dc ON d.id = dc.dot_id
LEFT JOIN tbl_company cp ON dc.company_id = cp.id
LEFT JOIN eb_codes ch ON ch.type = 18 AND b.order_channel_id = ch.code_num
LEFT JOIN eb_codes te ON te.type = 17 AND b.order_terminal_type = te.code_num
