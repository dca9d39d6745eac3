-- Transport records widened by left joins; to-many sides keep their greatest-id row per key.
, wd_codes AS (
    SELECT type, TRY_CAST(code AS BIGINT) AS code_num, code, code_desc FROM tbl_codes
    WHERE TRY_CAST(code AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type, TRY_CAST(code AS BIGINT) ORDER BY id DESC) = 1
)
, wd_wmap AS (
    SELECT warehouse_id, company_id FROM tbl_company_warehouse_map WHERE warehouse_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY id DESC) = 1
)
, wd_waybill AS (
    SELECT waybill_number, express_bill_number FROM tbl_waybill WHERE waybill_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY waybill_number ORDER BY id DESC) = 1
)
, wd_bill AS (
    SELECT express_number, cid FROM tbl_express_bill WHERE express_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY express_number ORDER BY id DESC) = 1
)
, wd_sender AS (
    SELECT ciid, pkg_id FROM tbl_consumer_sender_info WHERE ciid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ciid ORDER BY id DESC) = 1
)
, wd_inbound AS (
    SELECT warehouse_id, pw_dot_id FROM tbl_push_warehouse WHERE warehouse_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY id DESC) = 1
)
SELECT t.id, t.pw_id, t.pw_waybill_id, t.pw_waybill_number, t.ow_id, t.ow_waybill_id, t.ow_waybill_number,
       t.sw_id, t.ew_id, t.transport_tool_id, t.pw_driver1_id, t.pw_driver2_id, t.pw_driver3_id, t.ow_driver1_id,
       t.ow_driver2_id, t.ow_driver3_id, t.route_id, TRY_CAST(t.distance AS INTEGER) AS distance,
       TRY_CAST(t.duration AS INTEGER) AS duration, t.state, t.start_vehicle_dt, t.predict_arrivals_dt,
       t.actual_arrivals_dt, t.cdt, t.udt, t.remark,
       wh.name AS sw_name, cp.id AS company_id, cp.company_name, ar.id AS area_id, ar.name AS area_name,
       pk.id AS package_id, pk.name AS package_name, cu.id AS cid, cu.name AS cname,
       TRY_CAST(ct.code AS INTEGER) AS ctype, ct.code_desc AS ctype_name, dt.id AS dot_id, dt.dot_name,
       strftime(t.cdt, '%Y%m%d') AS day
FROM tbl_transport_record t
LEFT JOIN wd_wmap m ON t.sw_id = m.warehouse_id
LEFT JOIN tbl_company cp ON m.company_id = cp.id
LEFT JOIN tbl_areas ar ON cp.city_id = ar.id
LEFT JOIN wd_waybill wb ON t.pw_waybill_number = wb.waybill_number
LEFT JOIN wd_bill b ON wb.express_bill_number = b.express_number
LEFT JOIN wd_sender s ON b.cid = s.ciid
LEFT JOIN tbl_express_package pk ON s.pkg_id = pk.id
LEFT JOIN tbl_customer cu ON s.ciid = cu.id
LEFT JOIN wd_codes ct ON ct.type = 16 AND cu.type = ct.code_num
LEFT JOIN tbl_warehouse wh ON t.sw_id = wh.id
LEFT JOIN wd_inbound ib ON wh.id = ib.warehouse_id
LEFT JOIN tbl_dot dt ON ib.pw_dot_id = dt.id
