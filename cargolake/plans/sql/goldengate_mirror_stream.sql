-- Live rows of all GoldenGate tables with the columns that nearly all of them have.
SELECT table_name, id, pos AS seq, TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
       TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt, img->>'remark' AS remark
FROM ogg_live WHERE table_name IN ('tbl_areas', 'tbl_charge_standard', 'tbl_codes', 'tbl_collect_package', 'tbl_company', 'tbl_company_dot_map', 'tbl_company_transport_route_ma', 'tbl_company_warehouse_map', 'tbl_consumer_sender_info', 'tbl_courier', 'tbl_deliver_package', 'tbl_deliver_region', 'tbl_delivery_record', 'tbl_department', 'tbl_dot', 'tbl_dot_transport_tool', 'tbl_driver', 'tbl_emp', 'tbl_emp_info_map', 'tbl_express_bill', 'tbl_express_package', 'tbl_fixed_area', 'tbl_goods_rack', 'tbl_job', 'tbl_out_warehouse', 'tbl_out_warehouse_detail', 'tbl_pkg', 'tbl_postal_standard', 'tbl_push_warehouse', 'tbl_push_warehouse_detail', 'tbl_route', 'tbl_service_evaluation', 'tbl_store_grid', 'tbl_transport_record', 'tbl_transport_tool', 'tbl_vehicle_monitor', 'tbl_warehouse', 'tbl_warehouse_emp', 'tbl_warehouse_rack_map', 'tbl_warehouse_receipt', 'tbl_warehouse_receipt_detail', 'tbl_warehouse_send_vehicle', 'tbl_warehouse_transport_tool', 'tbl_warehouse_vehicle_map', 'tbl_waybill', 'tbl_waybill_line', 'tbl_waybill_state_record', 'tbl_work_time')
