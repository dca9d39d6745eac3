-- Current state of the source tables, typed by their schemas, from the retained change topics.
-- GoldenGate: per (table, id) the change with the greatest pos wins; a delete removes the id.
-- Canal: one row change per element of data, ordered by (es, event id, position in data).
WITH ogg_raw AS (
    SELECT value FROM ogg_base_load
    UNION ALL
    SELECT value FROM ogg_messages
),
ogg_ok AS (
    SELECT TRY_CAST(value AS JSON) AS j
    FROM ogg_raw
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
),
ogg_changes AS (
    SELECT
        regexp_replace(j->>'table', '[A-Z]+\.', '', 'g') AS table_name,
        j->>'op_type' AS op_type,
        j->>'op_ts' AS op_ts,
        j->>'pos' AS pos,
        CASE WHEN json_type(j->'before') = 'OBJECT' THEN j->'before' END AS before_img,
        CASE WHEN json_type(j->'after') = 'OBJECT' THEN j->'after' END AS after_img
    FROM ogg_ok
),
ogg_imaged AS (
    SELECT *, coalesce(after_img, before_img) AS img, TRY_CAST(coalesce(after_img, before_img)->>'id' AS BIGINT) AS id
    FROM ogg_changes
    WHERE coalesce(after_img, before_img) IS NOT NULL
),
ogg_live AS (
    SELECT table_name, id, pos, img
    FROM ogg_imaged
    WHERE id IS NOT NULL AND pos IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY pos DESC) = 1
        AND coalesce(op_type, '') NOT IN ('D', 'DELETE')
),
canal_ok AS (
    SELECT TRY_CAST(value AS JSON) AS j
    FROM canal_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
),
canal_events AS (
    SELECT
        j,
        TRY_CAST(j->>'es' AS BIGINT) AS es,
        TRY_CAST(j->>'id' AS BIGINT) AS batch_id,
        j->>'type' AS typ,
        CASE WHEN starts_with(j->>'table', 'crm_') THEN 'tbl_' || substr(j->>'table', 5) ELSE j->>'table' END AS table_name,
        CASE WHEN json_type(j->'data') = 'ARRAY' THEN json_array_length(j->'data') ELSE 0 END AS n
    FROM canal_ok
    WHERE coalesce(TRY_CAST(j->>'isDdl' AS BOOLEAN), false) = false
),
canal_rows AS (
    SELECT table_name, typ, es, batch_id, row_pos, json_extract(j, '$.data[' || row_pos || ']') AS img
    FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS row_pos FROM canal_events WHERE n > 0)
),
canal_live AS (
    SELECT table_name, TRY_CAST(img->>'id' AS BIGINT) AS id, es, batch_id, row_pos, img
    FROM canal_rows
    WHERE TRY_CAST(img->>'id' AS BIGINT) IS NOT NULL
      AND table_name IN ('tbl_customer', 'tbl_address', 'tbl_consumer_address_map')
    QUALIFY row_number() OVER (PARTITION BY table_name, TRY_CAST(img->>'id' AS BIGINT)
                               ORDER BY es DESC, batch_id DESC, row_pos DESC) = 1
        AND coalesce(typ, '') NOT IN ('D', 'DELETE')
),
tbl_express_bill AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'express_number' AS express_number,
        TRY_CAST(img->>'cid' AS BIGINT) AS cid,
        TRY_CAST(img->>'eid' AS BIGINT) AS eid,
        TRY_CAST(img->>'order_channel_id' AS BIGINT) AS order_channel_id,
        TRY_STRPTIME(trim(img->>'order_dt'), '%Y-%m-%d %H:%M:%S') AS order_dt,
        TRY_CAST(img->>'order_terminal_type' AS INTEGER) AS order_terminal_type,
        TRY_CAST(img->>'order_terminal_os_type' AS INTEGER) AS order_terminal_os_type,
        TRY_STRPTIME(trim(img->>'reserve_dt'), '%Y-%m-%d %H:%M:%S') AS reserve_dt,
        TRY_CAST(img->>'is_collect_package_timeout' AS INTEGER) AS is_collect_package_timeout,
        TRY_STRPTIME(trim(img->>'timeout_dt'), '%Y-%m-%d %H:%M:%S') AS timeout_dt,
        TRY_CAST(img->>'type' AS INTEGER) AS type,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_express_bill'
),
tbl_waybill AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'express_bill_number' AS express_bill_number,
        img->>'waybill_number' AS waybill_number,
        TRY_CAST(img->>'cid' AS BIGINT) AS cid,
        TRY_CAST(img->>'eid' AS BIGINT) AS eid,
        TRY_CAST(img->>'order_channel_id' AS BIGINT) AS order_channel_id,
        TRY_STRPTIME(trim(img->>'order_dt'), '%Y-%m-%d %H:%M:%S') AS order_dt,
        TRY_CAST(img->>'order_terminal_type' AS INTEGER) AS order_terminal_type,
        TRY_CAST(img->>'order_terminal_os_type' AS INTEGER) AS order_terminal_os_type,
        TRY_STRPTIME(trim(img->>'reserve_dt'), '%Y-%m-%d %H:%M:%S') AS reserve_dt,
        TRY_CAST(img->>'is_collect_package_timeout' AS INTEGER) AS is_collect_package_timeout,
        TRY_CAST(img->>'pkg_id' AS BIGINT) AS pkg_id,
        img->>'pkg_number' AS pkg_number,
        img->>'timeout_dt' AS timeout_dt,
        TRY_CAST(img->>'transform_type' AS INTEGER) AS transform_type,
        img->>'delivery_customer_name' AS delivery_customer_name,
        img->>'delivery_addr' AS delivery_addr,
        img->>'delivery_mobile' AS delivery_mobile,
        img->>'delivery_tel' AS delivery_tel,
        img->>'receive_customer_name' AS receive_customer_name,
        img->>'receive_addr' AS receive_addr,
        img->>'receive_mobile' AS receive_mobile,
        img->>'receive_tel' AS receive_tel,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_waybill'
),
tbl_transport_record AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        TRY_CAST(img->>'pw_id' AS BIGINT) AS pw_id,
        TRY_CAST(img->>'pw_waybill_id' AS BIGINT) AS pw_waybill_id,
        img->>'pw_waybill_number' AS pw_waybill_number,
        TRY_CAST(img->>'ow_id' AS BIGINT) AS ow_id,
        TRY_CAST(img->>'ow_waybill_id' AS BIGINT) AS ow_waybill_id,
        img->>'ow_waybill_number' AS ow_waybill_number,
        TRY_CAST(img->>'sw_id' AS BIGINT) AS sw_id,
        TRY_CAST(img->>'ew_id' AS BIGINT) AS ew_id,
        TRY_CAST(img->>'transport_tool_id' AS BIGINT) AS transport_tool_id,
        TRY_CAST(img->>'pw_driver1_id' AS BIGINT) AS pw_driver1_id,
        TRY_CAST(img->>'pw_driver2_id' AS BIGINT) AS pw_driver2_id,
        TRY_CAST(img->>'pw_driver3_id' AS BIGINT) AS pw_driver3_id,
        TRY_CAST(img->>'ow_driver1_id' AS BIGINT) AS ow_driver1_id,
        TRY_CAST(img->>'ow_driver2_id' AS BIGINT) AS ow_driver2_id,
        TRY_CAST(img->>'ow_driver3_id' AS BIGINT) AS ow_driver3_id,
        TRY_CAST(img->>'route_id' AS BIGINT) AS route_id,
        TRY_CAST(img->>'distance' AS BIGINT) AS distance,
        TRY_CAST(img->>'duration' AS BIGINT) AS duration,
        TRY_CAST(img->>'state' AS INTEGER) AS state,
        TRY_STRPTIME(trim(img->>'start_vehicle_dt'), '%Y-%m-%d %H:%M:%S') AS start_vehicle_dt,
        TRY_STRPTIME(trim(img->>'predict_arrivals_dt'), '%Y-%m-%d %H:%M:%S') AS predict_arrivals_dt,
        TRY_STRPTIME(trim(img->>'actual_arrivals_dt'), '%Y-%m-%d %H:%M:%S') AS actual_arrivals_dt,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_transport_record'
),
tbl_courier AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'job_num' AS job_num,
        img->>'name' AS name,
        TRY_STRPTIME(trim(img->>'birathday'), '%Y-%m-%d %H:%M:%S') AS birathday,
        img->>'tel' AS tel,
        img->>'pda_num' AS pda_num,
        TRY_CAST(img->>'car_id' AS BIGINT) AS car_id,
        TRY_CAST(img->>'postal_standard_id' AS BIGINT) AS postal_standard_id,
        img->>'work_time_id' AS work_time_id,
        TRY_CAST(img->>'dot_id' AS BIGINT) AS dot_id,
        TRY_CAST(img->>'state' AS BIGINT) AS state,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_courier'
),
tbl_customer AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'name' AS name,
        img->>'tel' AS tel,
        img->>'mobile' AS mobile,
        img->>'email' AS email,
        TRY_CAST(img->>'type' AS INTEGER) AS type,
        TRY_CAST(img->>'is_own_reg' AS INTEGER) AS is_own_reg,
        TRY_STRPTIME(trim(img->>'reg_dt'), '%Y-%m-%d %H:%M:%S') AS reg_dt,
        img->>'reg_channel_id' AS reg_channel_id,
        TRY_CAST(img->>'state' AS INTEGER) AS state,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        TRY_STRPTIME(trim(img->>'last_login_dt'), '%Y-%m-%d %H:%M:%S') AS last_login_dt,
        img->>'remark' AS remark
    FROM canal_live WHERE table_name = 'tbl_customer'
),
tbl_address AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'name' AS name,
        img->>'tel' AS tel,
        img->>'mobile' AS mobile,
        img->>'detail_addr' AS detail_addr,
        TRY_CAST(img->>'area_id' AS BIGINT) AS area_id,
        img->>'gis_addr' AS gis_addr,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM canal_live WHERE table_name = 'tbl_address'
),
tbl_consumer_address_map AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        TRY_CAST(img->>'consumer_id' AS BIGINT) AS consumer_id,
        TRY_CAST(img->>'address_id' AS BIGINT) AS address_id,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM canal_live WHERE table_name = 'tbl_consumer_address_map'
),
tbl_pkg AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'pw_bill' AS pw_bill,
        TRY_CAST(img->>'pw_dot_id' AS BIGINT) AS pw_dot_id,
        TRY_CAST(img->>'warehouse_id' AS BIGINT) AS warehouse_id,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_pkg'
),
tbl_dot AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'dot_number' AS dot_number,
        img->>'dot_name' AS dot_name,
        img->>'dot_addr' AS dot_addr,
        img->>'dot_gis_addr' AS dot_gis_addr,
        img->>'dot_tel' AS dot_tel,
        TRY_CAST(img->>'company_id' AS BIGINT) AS company_id,
        TRY_CAST(img->>'manage_area_id' AS BIGINT) AS manage_area_id,
        img->>'manage_area_gis' AS manage_area_gis,
        TRY_CAST(img->>'state' AS BIGINT) AS state,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_dot'
),
tbl_company AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'company_name' AS company_name,
        TRY_CAST(img->>'city_id' AS BIGINT) AS city_id,
        img->>'company_number' AS company_number,
        img->>'company_addr' AS company_addr,
        img->>'company_addr_gis' AS company_addr_gis,
        img->>'company_tel' AS company_tel,
        TRY_CAST(img->>'is_sub_company' AS BIGINT) AS is_sub_company,
        TRY_CAST(img->>'state' AS BIGINT) AS state,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_company'
),
tbl_company_dot_map AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        TRY_CAST(img->>'company_id' AS BIGINT) AS company_id,
        TRY_CAST(img->>'dot_id' AS BIGINT) AS dot_id,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_company_dot_map'
),
tbl_company_warehouse_map AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        TRY_CAST(img->>'company_id' AS BIGINT) AS company_id,
        TRY_CAST(img->>'warehouse_id' AS BIGINT) AS warehouse_id,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_company_warehouse_map'
),
tbl_warehouse AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'name' AS name,
        img->>'addr' AS addr,
        img->>'addr_gis' AS addr_gis,
        TRY_CAST(img->>'company_id' AS BIGINT) AS company_id,
        TRY_CAST(img->>'employee_id' AS BIGINT) AS employee_id,
        TRY_CAST(img->>'type' AS INTEGER) AS type,
        img->>'area' AS area,
        TRY_CAST(img->>'is_lease' AS INTEGER) AS is_lease,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_warehouse'
),
tbl_areas AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'name' AS name,
        TRY_CAST(img->>'pid' AS BIGINT) AS pid,
        img->>'sname' AS sname,
        img->>'level' AS level,
        img->>'citycode' AS citycode,
        img->>'yzcode' AS yzcode,
        img->>'mername' AS mername,
        TRY_CAST(img->>'lng' AS DOUBLE) AS lng,
        TRY_CAST(img->>'lat' AS DOUBLE) AS lat,
        img->>'pinyin' AS pinyin
    FROM ogg_live WHERE table_name = 'tbl_areas'
),
tbl_route AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'start_station' AS start_station,
        TRY_CAST(img->>'start_station_area_id' AS BIGINT) AS start_station_area_id,
        TRY_CAST(img->>'start_warehouse_id' AS BIGINT) AS start_warehouse_id,
        img->>'end_station' AS end_station,
        TRY_CAST(img->>'end_station_area_id' AS BIGINT) AS end_station_area_id,
        TRY_CAST(img->>'end_warehouse_id' AS BIGINT) AS end_warehouse_id,
        TRY_CAST(img->>'mileage_m' AS INTEGER) AS mileage_m,
        TRY_CAST(img->>'time_consumer_minute' AS INTEGER) AS time_consumer_minute,
        TRY_CAST(img->>'state' AS BIGINT) AS state,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_route'
),
tbl_transport_tool AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'brand' AS brand,
        img->>'model' AS model,
        TRY_CAST(img->>'type' AS INTEGER) AS type,
        img->>'given_load' AS given_load,
        img->>'load_cn_unit' AS load_cn_unit,
        img->>'load_en_unit' AS load_en_unit,
        TRY_STRPTIME(trim(img->>'buy_dt'), '%Y-%m-%d %H:%M:%S') AS buy_dt,
        img->>'license_plate' AS license_plate,
        img->>'state' AS state,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_transport_tool'
),
tbl_codes AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'name' AS name,
        TRY_CAST(img->>'type' AS INTEGER) AS type,
        img->>'code' AS code,
        img->>'code_desc' AS code_desc,
        img->>'code_type' AS code_type,
        TRY_CAST(img->>'state' AS BIGINT) AS state,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt
    FROM ogg_live WHERE table_name = 'tbl_codes'
),
tbl_consumer_sender_info AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        TRY_CAST(img->>'ciid' AS BIGINT) AS ciid,
        TRY_CAST(img->>'pkg_id' AS BIGINT) AS pkg_id,
        TRY_CAST(img->>'express_bill_id' AS BIGINT) AS express_bill_id,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_consumer_sender_info'
),
tbl_express_package AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        img->>'scan_gun_id' AS scan_gun_id,
        img->>'name' AS name,
        TRY_CAST(img->>'cid' AS BIGINT) AS cid,
        TRY_CAST(img->>'weight' AS DOUBLE) AS weight,
        TRY_CAST(img->>'amount' AS DOUBLE) AS amount,
        TRY_CAST(img->>'coupon_id' AS BIGINT) AS coupon_id,
        TRY_CAST(img->>'coupon_amount' AS DOUBLE) AS coupon_amount,
        TRY_CAST(img->>'actual_amount' AS DOUBLE) AS actual_amount,
        TRY_CAST(img->>'insured_price' AS DOUBLE) AS insured_price,
        img->>'is_fragile' AS is_fragile,
        TRY_CAST(img->>'send_address_id' AS BIGINT) AS send_address_id,
        TRY_CAST(img->>'recv_address_id' AS BIGINT) AS recv_address_id,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_express_package'
),
tbl_push_warehouse AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        TRY_CAST(img->>'pw_waybill_id' AS BIGINT) AS pw_waybill_id,
        img->>'pw_waybill_number' AS pw_waybill_number,
        TRY_CAST(img->>'pw_dot_id' AS BIGINT) AS pw_dot_id,
        TRY_CAST(img->>'warehouse_id' AS BIGINT) AS warehouse_id,
        TRY_CAST(img->>'emp_id' AS BIGINT) AS emp_id,
        TRY_STRPTIME(trim(img->>'pw_start_dt'), '%Y-%m-%d %H:%M:%S') AS pw_start_dt,
        TRY_STRPTIME(trim(img->>'pw_end_dt'), '%Y-%m-%d %H:%M:%S') AS pw_end_dt,
        img->>'pw_position' AS pw_position,
        TRY_CAST(img->>'pw_reg_emp_id' AS BIGINT) AS pw_reg_emp_id,
        TRY_CAST(img->>'ow_reg_emp_scan_gun_id' AS BIGINT) AS ow_reg_emp_scan_gun_id,
        TRY_CAST(img->>'pw_confirm_emp_id' AS BIGINT) AS pw_confirm_emp_id,
        TRY_CAST(img->>'ow_confirm_emp_scan_gun_id' AS BIGINT) AS ow_confirm_emp_scan_gun_id,
        TRY_CAST(img->>'pw_box_emp_id' AS BIGINT) AS pw_box_emp_id,
        TRY_CAST(img->>'pw_box_scan_gun_id' AS BIGINT) AS pw_box_scan_gun_id,
        img->>'pw_after_seal_img' AS pw_after_seal_img,
        img->>'pw_receipt_number' AS pw_receipt_number,
        TRY_STRPTIME(trim(img->>'pw_receipt_dt'), '%Y-%m-%d %H:%M:%S') AS pw_receipt_dt,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_push_warehouse'
),
tbl_dot_transport_tool AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        TRY_CAST(img->>'dot_id' AS BIGINT) AS dot_id,
        TRY_CAST(img->>'transport_tool_id' AS BIGINT) AS transport_tool_id,
        TRY_STRPTIME(trim(img->>'allocate_dt'), '%Y-%m-%d %H:%M:%S') AS allocate_dt,
        TRY_CAST(img->>'state' AS INTEGER) AS state,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_dot_transport_tool'
),
tbl_warehouse_transport_tool AS (
    SELECT
        TRY_CAST(img->>'id' AS BIGINT) AS id,
        TRY_CAST(img->>'warehouse_id' AS BIGINT) AS warehouse_id,
        TRY_CAST(img->>'transport_tool_id' AS BIGINT) AS transport_tool_id,
        TRY_STRPTIME(trim(img->>'allocate_dt'), '%Y-%m-%d %H:%M:%S') AS allocate_dt,
        TRY_CAST(img->>'state' AS INTEGER) AS state,
        TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
        TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
        img->>'remark' AS remark
    FROM ogg_live WHERE table_name = 'tbl_warehouse_transport_tool'
)