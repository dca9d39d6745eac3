-- Values of referring columns that no row or code of their target has.
, rule (column_name, target, only_table, is_text) AS (
    VALUES ('cid', 'tbl_customer', NULL, false), ('ciid', 'tbl_customer', NULL, false), ('consumer_id', 'tbl_customer', NULL, false),
           ('eid', 'tbl_courier', NULL, false), ('dot_id', 'tbl_dot', NULL, false), ('pw_dot_id', 'tbl_dot', NULL, false),
           ('warehouse_id', 'tbl_warehouse', NULL, false), ('sw_id', 'tbl_warehouse', NULL, false), ('ew_id', 'tbl_warehouse', NULL, false),
           ('company_id', 'tbl_company', NULL, false), ('transport_tool_id', 'tbl_transport_tool', NULL, false),
           ('route_id', 'tbl_route', NULL, false), ('address_id', 'tbl_address', NULL, false), ('area_id', 'tbl_areas', NULL, false),
           ('manage_area_id', 'tbl_areas', NULL, false), ('city_id', 'tbl_areas', NULL, false),
           ('pw_waybill_number', 'waybill number', NULL, true), ('express_bill_number', 'bill number', NULL, true),
           ('pw_bill', 'bill number', NULL, true), ('order_channel_id', '18', NULL, false), ('order_terminal_type', '17', NULL, false),
           ('type', '16', 'tbl_customer', false), ('type', '9', 'tbl_transport_tool', false), ('state', '10', 'tbl_transport_tool', false)
), live AS (
    SELECT table_name, id, img FROM ogg_live UNION ALL SELECT table_name, id, img FROM canal_live
), held AS (
    SELECT table_name, column_name, target,
           CASE WHEN is_text THEN img->>column_name ELSE CAST(TRY_CAST(img->>column_name AS BIGINT) AS VARCHAR) END AS missing
    FROM live JOIN rule ON only_table IS NULL OR only_table = table_name
), target AS (
    SELECT table_name AS target, CAST(id AS VARCHAR) AS value FROM live
    UNION SELECT 'waybill number', waybill_number FROM tbl_waybill
    UNION SELECT 'bill number', express_number FROM tbl_express_bill
    UNION SELECT CAST(type AS VARCHAR), CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) FROM tbl_codes
)
SELECT table_name, column_name, missing, count(*) AS referring_rows
FROM held h WHERE missing IS NOT NULL AND NOT EXISTS (SELECT 1 FROM target t WHERE t.target = h.target AND t.value = h.missing)
GROUP BY table_name, column_name, missing
