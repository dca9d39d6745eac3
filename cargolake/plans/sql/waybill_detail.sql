-- Waybills widened by left joins; the transport leg, warehouse maps keep their greatest-id row per key.
, wb_leg AS (
    SELECT pw_waybill_number, sw_id, ew_id, transport_tool_id, route_id FROM tbl_transport_record
    WHERE pw_waybill_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pw_waybill_number ORDER BY id DESC) = 1
)
, wb_wh_company AS (
    SELECT m.warehouse_id, c.id AS company_id, c.company_name
    FROM (SELECT warehouse_id, company_id FROM tbl_company_warehouse_map WHERE warehouse_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY id DESC) = 1) m
    LEFT JOIN tbl_company c ON m.company_id = c.id
)
, wb_codes AS (
    SELECT type, TRY_CAST(code AS BIGINT) AS code_num, code_desc FROM tbl_codes
    WHERE TRY_CAST(code AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type, TRY_CAST(code AS BIGINT) ORDER BY id DESC) = 1
)
SELECT w.*, c.name AS cname, c.type AS ctype, ct.code_desc AS ctype_name, co.name AS ename,
       d.id AS dot_id, d.dot_name, ar.id AS area_id, ar.name AS area_name, ch.code_desc AS order_channel_name,
       l.sw_id, sw.name AS sw_name, swc.company_id AS sw_company_id, swc.company_name AS sw_company_name,
       l.ew_id, ew.name AS ew_name, ewc.company_id AS ew_company_id, ewc.company_name AS ew_company_name,
       tt.id AS tt_id, tt.license_plate AS tt_name, l.route_id, r.start_station || r.end_station AS route_name,
       strftime(w.cdt, '%Y%m%d') AS day
FROM tbl_waybill w
LEFT JOIN tbl_courier co ON w.eid = co.id
LEFT JOIN tbl_dot d ON co.dot_id = d.id
LEFT JOIN tbl_areas ar ON d.manage_area_id = ar.id
LEFT JOIN wb_leg l ON w.waybill_number = l.pw_waybill_number
LEFT JOIN tbl_warehouse sw ON l.sw_id = sw.id
LEFT JOIN wb_wh_company swc ON l.sw_id = swc.warehouse_id
LEFT JOIN tbl_warehouse ew ON l.ew_id = ew.id
LEFT JOIN wb_wh_company ewc ON l.ew_id = ewc.warehouse_id
LEFT JOIN tbl_transport_tool tt ON l.transport_tool_id = tt.id
LEFT JOIN tbl_route r ON l.route_id = r.id
LEFT JOIN tbl_customer c ON w.cid = c.id
LEFT JOIN wb_codes ch ON ch.type = 18 AND w.order_channel_id = ch.code_num
LEFT JOIN wb_codes ct ON ct.type = 16 AND c.type = ct.code_num
