-- One row per insert or update, valid until the next change of the same row.
, single AS (
    SELECT table_name, id, pos, op_type, op_ts, img FROM ogg_imaged
    WHERE id IS NOT NULL AND pos IS NOT NULL AND table_name IN ('tbl_areas', 'tbl_charge_standard', 'tbl_codes', 'tbl_collect_package', 'tbl_company', 'tbl_company_dot_map', 'tbl_company_transport_route_ma', 'tbl_company_warehouse_map', 'tbl_consumer_sender_info', 'tbl_courier', 'tbl_deliver_package', 'tbl_deliver_region', 'tbl_delivery_record', 'tbl_department', 'tbl_dot', 'tbl_dot_transport_tool', 'tbl_driver', 'tbl_emp', 'tbl_emp_info_map', 'tbl_express_bill', 'tbl_express_package', 'tbl_fixed_area', 'tbl_goods_rack', 'tbl_job', 'tbl_out_warehouse', 'tbl_out_warehouse_detail', 'tbl_pkg', 'tbl_postal_standard', 'tbl_push_warehouse', 'tbl_push_warehouse_detail', 'tbl_route', 'tbl_service_evaluation', 'tbl_store_grid', 'tbl_transport_record', 'tbl_transport_tool', 'tbl_vehicle_monitor', 'tbl_warehouse', 'tbl_warehouse_emp', 'tbl_warehouse_rack_map', 'tbl_warehouse_receipt', 'tbl_warehouse_receipt_detail', 'tbl_warehouse_send_vehicle', 'tbl_warehouse_transport_tool', 'tbl_warehouse_vehicle_map', 'tbl_waybill', 'tbl_waybill_line', 'tbl_waybill_state_record', 'tbl_work_time')
    QUALIFY row_number() OVER (PARTITION BY table_name, id, pos) = 1
), ordered AS (
    SELECT *, TRY_CAST(op_ts AS TIMESTAMP) AS valid_from,
           lead(TRY_CAST(op_ts AS TIMESTAMP)) OVER w AS valid_to, lead(pos) OVER w IS NULL AS is_current,
           coalesce(op_type, '') IN ('D', 'DELETE') AS deleted
    FROM single WINDOW w AS (PARTITION BY table_name, id ORDER BY pos)
)
SELECT table_name, id, row_number() OVER (PARTITION BY table_name, id ORDER BY pos) AS version, pos AS seq,
       valid_from, valid_to, is_current, CAST(img AS MAP(VARCHAR, VARCHAR)) AS image
FROM ordered WHERE NOT deleted
