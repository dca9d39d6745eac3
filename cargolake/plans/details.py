"""Detail tables: current facts widened with their dimensions by left joins.

Rules shared by all detail tables:

* inputs are current states from the mirror store, typed by the registry;
* every join is a left join and keeps unmatched facts;
* a to-many side keeps only its greatest-``id`` row per join key, reduced
  *before* the join, so a fact row never multiplies;
* codes match when the number equals the code text as an integer.

Plan shape: small dimension chains (outlet -> company, warehouse -> company ->
city) are joined to each other first, then to the fact once. Dimensions with the
same fact key are merged by a full join before they meet the fact: adaptive
execution splits a hot key (a large merchant, a busy warehouse) only where no
second join relies on the same partitioning. All join strategies are left to
adaptive execution, which broadcasts small sides from runtime sizes.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake import schemas
from cargolake.operators.relational import code_slice, decode_code, greatest_per_key, linked_dimension, lookup
from cargolake.plans.mirror import mirror_for
from cargolake.session import table_home
from cargolake.sources.layout import write_keyed_table


class Tables(Protocol):
    def table(self, table: str, exclude: tuple[str, ...] = ()) -> DataFrame: ...


def _day(col: str, pattern: str) -> F.Column:
    return F.date_format(F.col(col), pattern)


def bill_outlets(t: Tables) -> DataFrame:
    """Outlet and delivery company of every bill number (``pw_bill``), through the latest parcel record and company link."""
    company = t.table("tbl_company").select("id", "company_name")
    dot_company = lookup(
        greatest_per_key(t.table("tbl_company_dot_map").select("id", "dot_id", "company_id"), "dot_id"),
        company, "company_id", "id", {"company_name": "company_name"},
    )
    dots = lookup(t.table("tbl_dot").select("id", "dot_name"), dot_company, "id", "dot_id", {"company_name": "company_name"})
    pkg = greatest_per_key(t.table("tbl_pkg").select("id", "pw_bill", "pw_dot_id"), "pw_bill")
    return lookup(pkg, dots, "pw_dot_id", "id", {"dot_id": "id", "dot_name": "dot_name", "company_name": "company_name"})


# The tables that express bill details are built from.
EXPRESS_BILL_TABLES = (
    "tbl_express_bill", "tbl_codes", "tbl_customer", "tbl_consumer_address_map", "tbl_address", "tbl_company", "tbl_company_dot_map",
    "tbl_dot", "tbl_pkg", "tbl_courier",
)
# The tables that warehouse details are built from.
WAREHOUSE_TABLES = (
    "tbl_transport_record", "tbl_codes", "tbl_company", "tbl_areas", "tbl_company_warehouse_map", "tbl_push_warehouse", "tbl_dot",
    "tbl_warehouse", "tbl_consumer_sender_info", "tbl_express_package", "tbl_customer", "tbl_express_bill", "tbl_waybill",
)
EXPRESS_BILL_DETAIL_COLUMNS = [
    "id", "express_number", "cid", "cname", "caddress", "eid", "ename", "dot_id", "dot_name", "company_name",
    "order_channel_id", "order_channel_name", "order_dt", "order_terminal_type", "order_terminal_type_name",
    "order_terminal_os_type", "reserve_dt", "is_collect_package_timeout", "timeout_dt", "type", "cdt", "udt",
    "remark", "day",
]


def express_bill_detail(t: Tables, bills: DataFrame | None = None) -> DataFrame:
    """Express bills with courier, customer, address, outlet, company, channel and terminal labels.

    ``bills`` restricts the facts (an increment); dimensions are always the full current states.
    ``order_terminal_type`` and its name come from the dictionary row, so both are
    NULL for an unknown terminal. ``day`` is ``cdt`` as ``yyyy-MM-dd``.
    """
    bills = t.table("tbl_express_bill") if bills is None else bills
    codes = t.table("tbl_codes")

    customer = t.table("tbl_customer").select(F.col("id").alias("party"), F.col("name").alias("cname"), "type")
    address = linked_dimension(t.table("tbl_consumer_address_map"), t.table("tbl_address"), "consumer_id", "address_id", "id",
                               {"caddress": "detail_addr"})
    parties = customer.join(address.withColumnRenamed("consumer_id", "party"), "party", "full")

    df = bills.withColumnRenamed("type", "_bill_type")
    df = lookup(df, parties, "cid", "party", {"cname": "cname", "type": "type", "caddress": "caddress"})
    df = lookup(df, bill_outlets(t), "express_number", "pw_bill", {"dot_id": "dot_id", "dot_name": "dot_name", "company_name": "company_name"})
    df = lookup(df, t.table("tbl_courier").select("id", "name"), "eid", "id", {"ename": "name"})
    df = decode_code(df, code_slice(codes, schemas.CODE_ORDER_CHANNEL), "order_channel_id", "order_channel_name", broadcast=False)
    df = df.withColumnRenamed("order_terminal_type", "_terminal")
    df = decode_code(
        df, code_slice(codes, schemas.CODE_TERMINAL_TYPE), "_terminal", "order_terminal_type_name",
        code_as="order_terminal_type", broadcast=False,
    )
    df = df.withColumn("day", _day("cdt", "yyyy-MM-dd"))
    return df.select(*EXPRESS_BILL_DETAIL_COLUMNS)


WAYBILL_EXTRA_COLUMNS = [
    "cname", "ctype", "ctype_name", "ename", "dot_id", "dot_name", "area_id", "area_name", "order_channel_name",
    "sw_id", "sw_name", "sw_company_id", "sw_company_name", "ew_id", "ew_name", "ew_company_id", "ew_company_name",
    "tt_id", "tt_name", "route_id", "route_name", "day",
]


def _warehouse_company(t: Tables) -> DataFrame:
    """warehouse_id -> (company_id, company_name) through the greatest map row."""
    wmap = greatest_per_key(t.table("tbl_company_warehouse_map").select("id", "warehouse_id", "company_id"), "warehouse_id")
    return lookup(wmap.drop("id"), t.table("tbl_company").select("id", "company_name"), "company_id", "id",
                  {"company_ref": "id", "company_name": "company_name"})


def waybill_detail(t: Tables, waybills: DataFrame | None = None) -> DataFrame:
    """Waybills with courier, outlet, area, transport leg, warehouses and companies, vehicle, route and customer.

    ``waybills`` restricts the facts (an increment); dimensions are always the full current states.

    ``sw_id``, ``ew_id`` and ``route_id`` come from the waybill's (greatest-id)
    transport record; ``dot_id``, ``area_id`` and ``tt_id`` come from the
    dimension rows, so they are NULL when unmatched. ``day`` is ``yyyyMMdd``.
    """
    waybills = t.table("tbl_waybill") if waybills is None else waybills
    codes = t.table("tbl_codes")
    fact_cols = [c for c, _ in schemas.columns("tbl_waybill")]

    areas = t.table("tbl_areas").select("id", "name")
    dots = lookup(t.table("tbl_dot").select("id", "dot_name", "manage_area_id"), areas, "manage_area_id", "id",
                  {"area_id": "id", "area_name": "name"})
    couriers = lookup(t.table("tbl_courier").select("id", "name", "dot_id"), dots, "dot_id", "id",
                      {"dot_ref": "id", "dot_name": "dot_name", "area_id": "area_id", "area_name": "area_name"})
    legs = greatest_per_key(
        t.table("tbl_transport_record").select("id", "pw_waybill_number", "sw_id", "ew_id", "transport_tool_id", "route_id"),
        "pw_waybill_number",
    )
    warehouses = t.table("tbl_warehouse").select(F.col("id").alias("warehouse_id"), "name")
    sites = warehouses.join(_warehouse_company(t).select("warehouse_id", "company_ref", "company_name"), "warehouse_id", "full")
    routes = t.table("tbl_route").select("id", F.concat("start_station", "end_station").alias("route_name"))
    tools = t.table("tbl_transport_tool").select("id", "license_plate")
    customer = t.table("tbl_customer").select("id", "name", "type")

    df = lookup(waybills, legs, "waybill_number", "pw_waybill_number",
                {"sw_id": "sw_id", "ew_id": "ew_id", "_tool": "transport_tool_id", "route_id": "route_id"})
    df = lookup(df, customer, "cid", "id", {"cname": "name", "ctype": "type"})
    df = lookup(df, couriers, "eid", "id", {"ename": "name", "dot_id": "dot_ref", "dot_name": "dot_name",
                                             "area_id": "area_id", "area_name": "area_name"})
    for side in ("sw", "ew"):
        df = lookup(df, sites, f"{side}_id", "warehouse_id",
                    {f"{side}_name": "name", f"{side}_company_id": "company_ref", f"{side}_company_name": "company_name"})
    df = lookup(df, tools, "_tool", "id", {"tt_id": "id", "tt_name": "license_plate"})
    df = lookup(df, routes, "route_id", "id", {"route_name": "route_name"})
    df = decode_code(df, code_slice(codes, schemas.CODE_ORDER_CHANNEL), "order_channel_id", "order_channel_name", broadcast=False)
    df = decode_code(df, code_slice(codes, schemas.CODE_CUSTOMER_TYPE), "ctype", "ctype_name", broadcast=False)
    df = df.withColumn("day", _day("cdt", "yyyyMMdd"))
    return df.select(*fact_cols, *WAYBILL_EXTRA_COLUMNS)


WAREHOUSE_EXTRA_COLUMNS = [
    "sw_name", "company_id", "company_name", "area_id", "area_name", "package_id", "package_name", "cid", "cname",
    "ctype", "ctype_name", "dot_id", "dot_name", "day",
]


def warehouse_detail(t: Tables, records: DataFrame | None = None) -> DataFrame:
    """Transport records with warehouse, company, city, waybill, bill, sender, package, customer and inbound outlet.

    The waybill -> bill -> sender -> package/customer chain is assembled keyed by
    waybill number before it meets the records, so each record joins it once.
    ``records`` restricts the facts (an increment); dimensions are always the full current states.
    """
    records = t.table("tbl_transport_record") if records is None else records
    codes = t.table("tbl_codes")
    fact_cols = [c for c, _ in schemas.columns("tbl_transport_record")]

    company_city = lookup(
        t.table("tbl_company").select("id", "company_name", "city_id"), t.table("tbl_areas").select("id", "name"),
        "city_id", "id", {"area_id": "id", "area_name": "name"},
    )
    wmap = greatest_per_key(t.table("tbl_company_warehouse_map").select("id", "warehouse_id", "company_id"), "warehouse_id")
    wh_company = lookup(wmap.drop("id"), company_city, "company_id", "id",
                        {"company_ref": "id", "company_name": "company_name", "area_id": "area_id", "area_name": "area_name"})

    inbound = greatest_per_key(t.table("tbl_push_warehouse").select("id", "warehouse_id", "pw_dot_id"), "warehouse_id")
    inbound = lookup(inbound.drop("id"), t.table("tbl_dot").select("id", "dot_name"), "pw_dot_id", "id",
                     {"dot_id": "id", "dot_name": "dot_name"})
    warehouses = lookup(t.table("tbl_warehouse").select("id", "name"), inbound, "id", "warehouse_id",
                        {"dot_id": "dot_id", "dot_name": "dot_name"})
    sites = warehouses.withColumnRenamed("id", "warehouse_id").join(
        wh_company.select("warehouse_id", "company_ref", "company_name", "area_id", "area_name"), "warehouse_id", "full")

    senders = greatest_per_key(t.table("tbl_consumer_sender_info").select("id", "ciid", "pkg_id"), "ciid")
    senders = lookup(senders, t.table("tbl_express_package").select("id", "name"), "pkg_id", "id",
                     {"package_id": "id", "package_name": "name"})
    senders = lookup(senders, t.table("tbl_customer").select("id", "name", "type"), "ciid", "id",
                     {"cid": "id", "cname": "name", "_ctype_raw": "type"})
    senders = decode_code(senders, code_slice(codes, schemas.CODE_CUSTOMER_TYPE), "_ctype_raw", "ctype_name",
                          code_as="ctype", broadcast=False)
    bills = greatest_per_key(t.table("tbl_express_bill").select("id", "express_number", "cid"), "express_number")
    bills = lookup(bills.drop("id"), senders, "cid", "ciid",
                   {"package_id": "package_id", "package_name": "package_name", "cust_id": "cid", "cname": "cname",
                    "ctype": "ctype", "ctype_name": "ctype_name"})
    waybills = greatest_per_key(t.table("tbl_waybill").select("id", "waybill_number", "express_bill_number"), "waybill_number")
    waybills = lookup(waybills.drop("id"), bills, "express_bill_number", "express_number",
                      {c: c for c in ("package_id", "package_name", "cust_id", "cname", "ctype", "ctype_name")})

    df = records.withColumn("distance", F.col("distance").try_cast("int")).withColumn(
        "duration", F.col("duration").try_cast("int"))
    df = lookup(df, sites, "sw_id", "warehouse_id",
                {"company_id": "company_ref", "company_name": "company_name", "area_id": "area_id", "area_name": "area_name",
                 "sw_name": "name", "dot_id": "dot_id", "dot_name": "dot_name"})
    df = lookup(df, waybills, "pw_waybill_number", "waybill_number",
                {"package_id": "package_id", "package_name": "package_name", "cid": "cust_id", "cname": "cname",
                 "ctype": "ctype", "ctype_name": "ctype_name"})
    df = df.withColumn("day", _day("cdt", "yyyyMMdd"))
    return df.select(*fact_cols, *WAREHOUSE_EXTRA_COLUMNS)


VEHICLE_COLUMNS = [
    "id", "brand", "model", "type", "type_name", "given_load", "load_cn_unit", "load_en_unit", "buy_dt",
    "license_plate", "state", "state_name", "cdt", "udt", "remark",
]
COMPANY_BLOCK = {
    "company_id": "id", "company_name": "company_name", "city_id": "city_id", "company_number": "company_number",
    "company_addr": "company_addr", "company_addr_gis": "company_addr_gis", "company_tel": "company_tel",
    "is_sub_company": "is_sub_company",
}
DOT_BLOCK = {
    "dot_id": "id", "dot_number": "dot_number", "dot_name": "dot_name", "dot_addr": "dot_addr",
    "dot_gis_addr": "dot_gis_addr", "dot_tel": "dot_tel", "manage_area_id": "manage_area_id",
    "manage_area_gis": "manage_area_gis",
}
WAREHOUSE_BLOCK = {
    "ws_id": "id", "name": "name", "addr": "addr", "addr_gis": "addr_gis", "employee_id": "employee_id",
    "ws_type": "type", "area": "area", "is_lease": "is_lease",
}


def _vehicle_assignments(t: Tables, assignment_table: str, site_key: str) -> tuple[DataFrame, DataFrame]:
    """(vehicle rows with their greatest-id assignment, assignments of unknown vehicles)."""
    codes = t.table("tbl_codes")
    assignments = t.table(assignment_table).select("id", "transport_tool_id", site_key, F.col("cdt").alias("_assigned"))
    vehicles = t.table("tbl_transport_tool").select(
        "id", "brand", "model", "type", F.col("given_load").try_cast("int").alias("given_load"),
        "load_cn_unit", "load_en_unit", "buy_dt", "license_plate", F.col("state").try_cast("int").alias("state"),
        "cdt", "udt", "remark",
    )
    rejects = assignments.join(vehicles.select(F.col("id").alias("_vid")), F.col("transport_tool_id") == F.col("_vid"), "left_anti")
    latest = greatest_per_key(assignments, "transport_tool_id")
    df = vehicles.join(latest.withColumnRenamed("id", "_assignment"), F.col("id") == F.col("transport_tool_id"), "inner")
    df = decode_code(df, code_slice(codes, schemas.CODE_VEHICLE_TYPE), "type", "type_name", broadcast=False)
    df = decode_code(df, code_slice(codes, schemas.CODE_VEHICLE_STATE), "state", "state_name", broadcast=False)
    return df.withColumn("day", _day("_assigned", "yyyyMMdd")), rejects


def dot_vehicle_detail(t: Tables) -> tuple[DataFrame, DataFrame]:
    """One row per vehicle assigned to an outlet, from its greatest-id assignment; plus rejected assignments."""
    df, rejects = _vehicle_assignments(t, "tbl_dot_transport_tool", "dot_id")
    dot_company = lookup(
        greatest_per_key(t.table("tbl_company_dot_map").select("id", "dot_id", F.col("company_id").alias("_company")), "dot_id").drop("id"),
        t.table("tbl_company"), "_company", "id", COMPANY_BLOCK,
    )
    dots = lookup(t.table("tbl_dot").select(*dict.fromkeys(DOT_BLOCK.values())), dot_company, "id", "dot_id", {c: c for c in COMPANY_BLOCK})
    df = lookup(df.withColumnRenamed("dot_id", "_site"), dots, "_site", "id", {**DOT_BLOCK, **{c: c for c in COMPANY_BLOCK}})
    return df.select(*VEHICLE_COLUMNS, *DOT_BLOCK, *COMPANY_BLOCK, "day"), rejects


def warehouse_vehicle_detail(t: Tables) -> tuple[DataFrame, DataFrame]:
    """One row per vehicle assigned to a warehouse, from its greatest-id assignment; plus rejected assignments."""
    df, rejects = _vehicle_assignments(t, "tbl_warehouse_transport_tool", "warehouse_id")
    wh_company = lookup(
        greatest_per_key(
            t.table("tbl_company_warehouse_map").select("id", "warehouse_id", F.col("company_id").alias("_company")), "warehouse_id"
        ).drop("id"),
        t.table("tbl_company"), "_company", "id", COMPANY_BLOCK,
    )
    warehouses = lookup(t.table("tbl_warehouse").select(*dict.fromkeys(WAREHOUSE_BLOCK.values())), wh_company, "id", "warehouse_id",
                        {c: c for c in COMPANY_BLOCK})
    df = lookup(df.withColumnRenamed("warehouse_id", "_site"), warehouses, "_site", "id",
                {**WAREHOUSE_BLOCK, **{c: c for c in COMPANY_BLOCK}})
    return df.select(*VEHICLE_COLUMNS, *WAREHOUSE_BLOCK, *COMPANY_BLOCK, "day"), rejects


PROFILE_COLUMNS = ["first_sender_id", "last_sender_id", "first_sender_cdt", "last_sender_cdt", "total_count", "total_amount"]


def sender_profile(t: Tables) -> DataFrame:
    """Per sending customer (``ciid``): first/last sender-info id, first/last package time, count and amount.

    Amounts are summed as ``decimal(18,2)`` so the result does not depend on row order.
    The aggregate combines map-side, so a merchant sending a tenth of all parcels is
    reduced inside each task before the shuffle.
    """
    senders = t.table("tbl_consumer_sender_info").select("id", "ciid", "pkg_id")
    packages = t.table("tbl_express_package").select("id", "cdt", "actual_amount")
    df = lookup(senders, packages, "pkg_id", "id", {"_pkg_cdt": "cdt", "_amount": "actual_amount"})
    return df.where(F.col("ciid").isNotNull()).groupBy("ciid").agg(
        F.min("id").alias("first_sender_id"),
        F.max("id").alias("last_sender_id"),
        F.min("_pkg_cdt").alias("first_sender_cdt"),
        F.max("_pkg_cdt").alias("last_sender_cdt"),
        F.count(F.lit(1)).alias("total_count"),
        F.sum(F.col("_amount").cast("decimal(18,2)")).cast("decimal(18,2)").alias("total_amount"),
    )


CUSTOMER_COLUMNS = [
    "id", "name", "tel", "mobile", "type", "type_name", "is_own_reg", "reg_dt", "reg_channel_id", "state", "cdt",
    "udt", "last_login_dt", "remark", *PROFILE_COLUMNS,
]


def customer_detail(t: Tables) -> DataFrame:
    """Current customers with their type label and lifetime shipping profile (always full history).

    A customer without shipments has NULL in all six profile columns.
    """
    codes = t.table("tbl_codes")
    df = t.table("tbl_customer", exclude=("email",))
    df = decode_code(df, code_slice(codes, schemas.CODE_CUSTOMER_TYPE), "type", "type_name", broadcast=False)
    df = lookup(df, sender_profile(t), "id", "ciid", {c: c for c in PROFILE_COLUMNS})
    return df.select(*CUSTOMER_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over retained change topics: (spark, source folder) -> stored table read back.


def express_bill_detail_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the express bill detail table from all current bills, stored partitioned by day."""
    out = table_home(spark, "express_bill_detail", warehouse)
    return write_keyed_table(express_bill_detail(mirror_for(spark, source_dir)), out, partition_by="day")


def waybill_detail_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the waybill detail table, stored partitioned by day."""
    out = table_home(spark, "waybill_detail", warehouse)
    return write_keyed_table(waybill_detail(mirror_for(spark, source_dir)), out, partition_by="day")


def warehouse_detail_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the warehouse (transport record) detail table, stored partitioned by day."""
    out = table_home(spark, "warehouse_detail", warehouse)
    return write_keyed_table(warehouse_detail(mirror_for(spark, source_dir, *WAREHOUSE_TABLES)), out, partition_by="day")


def _vehicle_job(spark: SparkSession, source_dir: str, name: str, build, warehouse: str | None) -> DataFrame:
    out = table_home(spark, name, warehouse)
    detail, rejects = build(mirror_for(spark, source_dir))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return write_keyed_table(detail, f"{out}/table", partition_by="day")


def dot_vehicle_detail_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the outlet vehicle detail table (keyed by vehicle); unknown-vehicle assignments go to rejects."""
    return _vehicle_job(spark, source_dir, "dot_vehicle_detail", dot_vehicle_detail, warehouse)


def warehouse_vehicle_detail_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the warehouse vehicle detail table (keyed by vehicle); unknown-vehicle assignments go to rejects."""
    return _vehicle_job(spark, source_dir, "warehouse_vehicle_detail", warehouse_vehicle_detail, warehouse)


def customer_detail_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the customer detail table keyed by id."""
    out = table_home(spark, "customer_detail", warehouse)
    return write_keyed_table(customer_detail(mirror_for(spark, source_dir)), out)


def sender_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sending customer shipping profile over current sender-info and package states."""
    return sender_profile(mirror_for(spark, source_dir))
