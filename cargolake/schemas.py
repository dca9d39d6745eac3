"""Schema registry of the 51 source tables mirrored by the warehouse.

Every table is keyed by ``id``; all other columns are nullable. Column names are
the source database names (misspellings such as ``birathday`` are kept because
they are the JSON keys of the change images). Source ``DATE``/``datetime``
columns are ``timestamp`` here and load as ``TimestampNTZType``.

The registry replaces one hand-written entity class per table: change images
are projected onto these schemas by :func:`cargolake.functions.casting.typed_image`.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source table schemas: "table: column type, column type, ...", in source column order.
_SCHEMA_TEXT = """
tbl_address: id bigint, name string, tel string, mobile string, detail_addr string, area_id bigint, gis_addr string, cdt timestamp, udt timestamp, remark string
tbl_areas: id bigint, name string, pid bigint, sname string, level string, citycode string, yzcode string, mername string, lng double, lat double, pinyin string
tbl_charge_standard: id bigint, start_area_id bigint, stop_area_id bigint, first_weight_charge string, follow_up_weight_charge string, prescription bigint, cdt timestamp, udt timestamp, remark string
tbl_codes: id bigint, name string, type int, code string, code_desc string, code_type string, state bigint, cdt timestamp, udt timestamp
tbl_collect_package: id bigint, cid bigint, eid bigint, pkg_id bigint, express_bill_id bigint, express_bill_number string, state int, collect_package_dt timestamp, cdt timestamp, udt timestamp, remark string
tbl_company: id bigint, company_name string, city_id bigint, company_number string, company_addr string, company_addr_gis string, company_tel string, is_sub_company bigint, state bigint, cdt timestamp, udt timestamp, remark string
tbl_company_dot_map: id bigint, company_id bigint, dot_id bigint, cdt timestamp, udt timestamp, remark string
tbl_company_transport_route_ma: id bigint, company_id bigint, transport_route_id bigint, cdt timestamp, udt timestamp, remark string
tbl_company_warehouse_map: id bigint, company_id bigint, warehouse_id bigint, cdt timestamp, udt timestamp, remark string
tbl_consumer_address_map: id bigint, consumer_id bigint, address_id bigint, cdt timestamp, udt timestamp, remark string
tbl_consumer_sender_info: id bigint, ciid bigint, pkg_id bigint, express_bill_id bigint, cdt timestamp, udt timestamp, remark string
tbl_courier: id bigint, job_num string, name string, birathday timestamp, tel string, pda_num string, car_id bigint, postal_standard_id bigint, work_time_id string, dot_id bigint, state bigint, cdt timestamp, udt timestamp, remark string
tbl_customer: id bigint, name string, tel string, mobile string, email string, type int, is_own_reg int, reg_dt timestamp, reg_channel_id string, state int, cdt timestamp, udt timestamp, last_login_dt timestamp, remark string
tbl_deliver_package: id bigint, emp_id bigint, waybill_id bigint, waybill_number string, express_bill_id bigint, express_bill_number string, package_id bigint, collect_package_dt timestamp, rece_type bigint, rece_dt timestamp, state int, cdt timestamp, udt timestamp, remark string
tbl_deliver_region: id bigint, search_keyword string, search_assist_keyword string, area_id bigint, fixed_area_id bigint, state bigint, cdt timestamp, udt timestamp, remark string
tbl_delivery_record: id bigint, cur_warehouse_id string, vehicle_id bigint, start_vehicle_dt timestamp, next_warehouse_id bigint, predict_arrivals_dt timestamp, actua_arrivals_dt timestamp, cdt timestamp, udt timestamp, remark string
tbl_department: id bigint, dep_name string, dep_level bigint, cdt timestamp, udt timestamp, remark string
tbl_dot: id bigint, dot_number string, dot_name string, dot_addr string, dot_gis_addr string, dot_tel string, company_id bigint, manage_area_id bigint, manage_area_gis string, state bigint, cdt timestamp, udt timestamp, remark string
tbl_dot_transport_tool: id bigint, dot_id bigint, transport_tool_id bigint, allocate_dt timestamp, state int, cdt timestamp, udt timestamp, remark string
tbl_driver: id bigint, job_number string, name string, gender string, birathday timestamp, state bigint, driver_license_number string, driver_license_type bigint, get_driver_license_dt timestamp, car_id bigint, cdt timestamp, udt timestamp, remark string
tbl_emp: id bigint, emp_number string, emp_name string, emp_gender bigint, emp_birathday timestamp, state bigint, cdt timestamp, udt timestamp, remark string
tbl_emp_info_map: id bigint, company_id bigint, dot_id bigint, emp_id bigint, job_id bigint, dep_id bigint, cdt timestamp, udt timestamp, remark string
tbl_express_bill: id bigint, express_number string, cid bigint, eid bigint, order_channel_id bigint, order_dt timestamp, order_terminal_type int, order_terminal_os_type int, reserve_dt timestamp, is_collect_package_timeout int, timeout_dt timestamp, type int, cdt timestamp, udt timestamp, remark string
tbl_express_package: id bigint, scan_gun_id string, name string, cid bigint, weight double, amount double, coupon_id bigint, coupon_amount double, actual_amount double, insured_price double, is_fragile string, send_address_id bigint, recv_address_id bigint, cdt timestamp, udt timestamp, remark string
tbl_fixed_area: id bigint, name string, emp_id bigint, operator_dt timestamp, operator_id bigint, gis_fence string, cdt timestamp, udt timestamp, remark string
tbl_goods_rack: id bigint, warehouse_name string, warehouse_addr string, warehouse_addr_gis string, company_id bigint, employee_id string, cdt timestamp, udt timestamp, remark string
tbl_job: id bigint, job_name string, job_level bigint, cdt timestamp, udt timestamp, remark string
tbl_out_warehouse: id bigint, pw_waybill_id bigint, pw_waybill_number string, ow_dot_id bigint, warehouse_id bigint, ow_vehicle_id bigint, ow_driver_emp_id bigint, ow_follow1_emp_id bigint, ow_follow2_emp_id bigint, ow_start_dt timestamp, ow_end_dt timestamp, ow_position string, ow_reg_emp_id bigint, ow_reg_scan_gun_id bigint, ow_confirm_emp_id bigint, ow_confirm_scan_gun_id bigint, ow_pre_seal_img string, ow_receipt_number string, ow_receipt_dt timestamp, cdt timestamp, udt timestamp, remark string
tbl_out_warehouse_detail: id bigint, push_warehouse_id bigint, push_warehouse_bill string, warehouse_id bigint, waybill_id bigint, pkg_id bigint, pkg_desc string, cdt timestamp, udt timestamp, remark string
tbl_pkg: id bigint, pw_bill string, pw_dot_id bigint, warehouse_id bigint, cdt timestamp, udt timestamp, remark string
tbl_postal_standard: id bigint, name string, min_weight string, min_length string, max_length string, trajectory string, cdt timestamp, udt timestamp, remark string
tbl_push_warehouse: id bigint, pw_waybill_id bigint, pw_waybill_number string, pw_dot_id bigint, warehouse_id bigint, emp_id bigint, pw_start_dt timestamp, pw_end_dt timestamp, pw_position string, pw_reg_emp_id bigint, ow_reg_emp_scan_gun_id bigint, pw_confirm_emp_id bigint, ow_confirm_emp_scan_gun_id bigint, pw_box_emp_id bigint, pw_box_scan_gun_id bigint, pw_after_seal_img string, pw_receipt_number string, pw_receipt_dt timestamp, cdt timestamp, udt timestamp, remark string
tbl_push_warehouse_detail: id bigint, push_warehouse_id bigint, push_warehouse_bill string, warehouse_id bigint, pw_start_dt string, pw_end_dt string, pack_id bigint, pack_desc string, cdt timestamp, udt timestamp, remark string
tbl_route: id bigint, start_station string, start_station_area_id bigint, start_warehouse_id bigint, end_station string, end_station_area_id bigint, end_warehouse_id bigint, mileage_m int, time_consumer_minute int, state bigint, cdt timestamp, udt timestamp, remark string
tbl_service_evaluation: id bigint, express_bill_id string, express_bill bigint, pack_score bigint, delivery_time_score string, courier_score bigint, cdt timestamp, udt timestamp, remark string
tbl_store_grid: id bigint, warehouse_name string, warehouse_addr string, warehouse_addr_gis string, company_id bigint, cdt timestamp, udt timestamp, remark string
tbl_transport_record: id bigint, pw_id bigint, pw_waybill_id bigint, pw_waybill_number string, ow_id bigint, ow_waybill_id bigint, ow_waybill_number string, sw_id bigint, ew_id bigint, transport_tool_id bigint, pw_driver1_id bigint, pw_driver2_id bigint, pw_driver3_id bigint, ow_driver1_id bigint, ow_driver2_id bigint, ow_driver3_id bigint, route_id bigint, distance bigint, duration bigint, state int, start_vehicle_dt timestamp, predict_arrivals_dt timestamp, actual_arrivals_dt timestamp, cdt timestamp, udt timestamp, remark string
tbl_transport_tool: id bigint, brand string, model string, type int, given_load string, load_cn_unit string, load_en_unit string, buy_dt timestamp, license_plate string, state string, cdt timestamp, udt timestamp, remark string
tbl_vehicle_monitor: id bigint, delivery_record bigint, empId bigint, express_bill__id string, cdt timestamp, udt timestamp, remark string
tbl_warehouse: id bigint, name string, addr string, addr_gis string, company_id bigint, employee_id bigint, type int, area string, is_lease int, cdt timestamp, udt timestamp, remark string
tbl_warehouse_emp: id bigint, job_num string, name string, birathday timestamp, tel string, type int, warehouse_id bigint, state int, cdt timestamp, udt timestamp, remark string
tbl_warehouse_rack_map: id bigint, warehouse_name string, warehouse_addr string, warehouse_addr_gis string, company_id bigint, cdt timestamp, udt timestamp, remark string
tbl_warehouse_receipt: id bigint, bill string, type int, warehouse_id bigint, operator_id bigint, state int, cdt timestamp, udt timestamp, remark string
tbl_warehouse_receipt_detail: id bigint, waybill_id bigint, pkg_id bigint, receipt_bill_id bigint, receipt_bill string, operator_id bigint, state int, cdt timestamp, udt timestamp, remark string
tbl_warehouse_send_vehicle: id bigint, out_warehouse_id bigint, out_warehouse_waybill_id bigint, out_warehouse_waybill_number string, vehicle_id bigint, driver1_id bigint, driver2_id bigint, start_vehicle_dt timestamp, next_warehouse_id bigint, predict_arrivals_dt timestamp, actual_arrivals_dt timestamp, state int, cdt timestamp, udt timestamp, remark string
tbl_warehouse_transport_tool: id bigint, warehouse_id bigint, transport_tool_id bigint, allocate_dt timestamp, state int, cdt timestamp, udt timestamp, remark string
tbl_warehouse_vehicle_map: id bigint, warehouse_id bigint, vehicle_id bigint, cdt timestamp, udt timestamp, remark string
tbl_waybill: id bigint, express_bill_number string, waybill_number string, cid bigint, eid bigint, order_channel_id bigint, order_dt timestamp, order_terminal_type int, order_terminal_os_type int, reserve_dt timestamp, is_collect_package_timeout int, pkg_id bigint, pkg_number string, timeout_dt string, transform_type int, delivery_customer_name string, delivery_addr string, delivery_mobile string, delivery_tel string, receive_customer_name string, receive_addr string, receive_mobile string, receive_tel string, cdt timestamp, udt timestamp, remark string
tbl_waybill_line: id bigint, waybill_number string, route_id bigint, serial_number string, transport_tool int, delivery_record_id bigint, cdt timestamp, udt timestamp, remark string
tbl_waybill_state_record: id bigint, waybill_id bigint, waybill_number string, employee_id string, consignee_id bigint, cur_warehouse_id bigint, next_warehouse_id bigint, deliverer_id bigint, cdt timestamp, udt timestamp, remark string
tbl_work_time: id bigint, name string, start_dt string, stop_dt string, saturday_start_dt string, saturday_stop_dt string, sunday_start_dt string, sunday_stop_dt string, state int, company_id bigint, operator_id bigint, cdt timestamp, udt timestamp, remark string
"""

# Tables that arrive through the CRM (Canal) topic; every other table arrives through GoldenGate.
CRM_TABLES = ("tbl_address", "tbl_consumer_address_map", "tbl_customer")

# Code dictionary slices (tbl_codes.type) used by the detail tables.
CODE_VEHICLE_TYPE = 9
CODE_VEHICLE_STATE = 10
CODE_CUSTOMER_TYPE = 16
CODE_TERMINAL_TYPE = 17
CODE_ORDER_CHANNEL = 18

KEY = "id"

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampNTZType(),
}


def _parse(text: str) -> dict[str, list[tuple[str, str]]]:
    tables: dict[str, list[tuple[str, str]]] = {}
    for line in text.strip().splitlines():
        name, cols = line.split(":", 1)
        tables[name.strip()] = [tuple(c.split()) for c in cols.split(",")]
    return tables


TABLES: dict[str, list[tuple[str, str]]] = _parse(_SCHEMA_TEXT)
OGG_TABLES = tuple(sorted(t for t in TABLES if t not in CRM_TABLES))


def columns(table: str) -> list[tuple[str, str]]:
    """(column, type name) pairs of a source table, in source order."""
    try:
        return TABLES[table]
    except KeyError:
        raise KeyError(f"unknown source table {table!r}") from None


def spark_type(type_name: str) -> T.DataType:
    return _TYPES[type_name]


def struct_type(table: str, nullable_key: bool = True) -> T.StructType:
    """Spark schema of a source table; the key is non-nullable when asked."""
    return T.StructType(
        [
            T.StructField(c, spark_type(t), nullable=(nullable_key or c != KEY))
            for c, t in columns(table)
        ]
    )
