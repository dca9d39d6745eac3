-- Latest change of every GoldenGate row (deletes included) with its normalized operation.
, landed AS (
    SELECT table_name, id, pos, img,
           CASE WHEN op_type IN ('U', 'UPDATE') THEN 'update' WHEN op_type IN ('D', 'DELETE') THEN 'delete' ELSE 'insert' END AS op
    FROM ogg_imaged
    WHERE id IS NOT NULL AND pos IS NOT NULL AND table_name IN ('tbl_areas', 'tbl_charge_standard', 'tbl_codes', 'tbl_collect_package', 'tbl_company', 'tbl_company_dot_map', 'tbl_company_transport_route_ma', 'tbl_company_warehouse_map', 'tbl_consumer_sender_info', 'tbl_courier', 'tbl_deliver_package', 'tbl_deliver_region', 'tbl_delivery_record', 'tbl_department', 'tbl_dot', 'tbl_dot_transport_tool', 'tbl_driver', 'tbl_emp', 'tbl_emp_info_map', 'tbl_express_bill', 'tbl_express_package', 'tbl_fixed_area', 'tbl_goods_rack', 'tbl_job', 'tbl_out_warehouse', 'tbl_out_warehouse_detail', 'tbl_pkg', 'tbl_postal_standard', 'tbl_push_warehouse', 'tbl_push_warehouse_detail', 'tbl_route', 'tbl_service_evaluation', 'tbl_store_grid', 'tbl_transport_record', 'tbl_transport_tool', 'tbl_vehicle_monitor', 'tbl_warehouse', 'tbl_warehouse_emp', 'tbl_warehouse_rack_map', 'tbl_warehouse_receipt', 'tbl_warehouse_receipt_detail', 'tbl_warehouse_send_vehicle', 'tbl_warehouse_transport_tool', 'tbl_warehouse_vehicle_map', 'tbl_waybill', 'tbl_waybill_line', 'tbl_waybill_state_record', 'tbl_work_time')
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY pos DESC) = 1
)
SELECT table_name, id, op, pos AS seq, CAST(img AS MAP(VARCHAR, VARCHAR)) AS image FROM landed
