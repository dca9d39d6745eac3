"""Daily KPI reports over the detail tables, and the customer KPI report.

Each daily report is one plan for all days and all dimensions
(:func:`cargolake.operators.relational.daily_spread`), however many days the
input holds, instead of a driver loop of per-day, per-dimension actions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.operators.relational import daily_spread
from cargolake.plans import details
from cargolake.plans.mirror import mirror_for
from cargolake.session import table_home
from cargolake.sources.layout import upsert_rows, write_keyed_table

EXPRESS_BILL_DIMS = [("type", "type"), ("dot", "dot_id"), ("channel", "order_channel_id"), ("terminal", "order_terminal_type")]
WAYBILL_DIMS = [("area", "area_id"), ("company", "sw_company_name"), ("dot", "dot_id"), ("route", "route_id"),
                ("tool", "tt_id"), ("ctype", "ctype")]
WAREHOUSE_DIMS = [("sw", "sw_id"), ("dot", "dot_id"), ("route", "route_id"), ("ctype", "ctype"),
                  ("package", "package_id"), ("area", "area_id"), ("company", "company_id")]
DOT_VEHICLE_DIMS = [("dot", "dot_id"), ("city", "city_id"), ("company", "company_id")]
WAREHOUSE_VEHICLE_DIMS = [("ws", "ws_id"), ("city", "city_id"), ("company", "company_id")]


def express_bill_summary(detail: DataFrame) -> DataFrame:
    """Per day: bill count, and spread over customer types, outlets, channels and terminals."""
    return daily_spread(detail, "day", EXPRESS_BILL_DIMS, total="total")


def waybill_summary(detail: DataFrame) -> DataFrame:
    """Per day: waybill count, and spread over areas, companies, outlets, routes, vehicles and customer types."""
    return daily_spread(detail, "day", WAYBILL_DIMS, total="total")


def warehouse_summary(detail: DataFrame) -> DataFrame:
    """Per day: spread of transport records over seven dimensions."""
    return daily_spread(detail, "day", WAREHOUSE_DIMS)


def dot_vehicle_summary(detail: DataFrame) -> DataFrame:
    """Per day: count and spread of outlet vehicles over outlets, cities and companies."""
    return daily_spread(detail, "day", DOT_VEHICLE_DIMS, sums=True)


def warehouse_vehicle_summary(detail: DataFrame) -> DataFrame:
    """Per day: count and spread of warehouse vehicles over warehouses, cities and companies."""
    return daily_spread(detail, "day", WAREHOUSE_VEHICLE_DIMS, sums=True)


def customer_summary(detail: DataFrame, as_of: dt.date) -> DataFrame:
    """One row of customer growth, retention, churn and spend KPIs for day ``as_of``.

    ``L`` is the date of the last shipment, ``G`` the registration date; day
    differences are calendar days and a NULL date meets no condition. Ratios
    with a zero denominator are NULL; empty input gives zero counts.
    """
    T = F.lit(as_of)
    L = F.to_date("last_sender_cdt")
    G = F.to_date("reg_dt")

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    agg = detail.agg(
        F.count(F.lit(1)).alias("customer_count"),
        count_if(G == F.date_sub(T, 1)).alias("addition_customer_count"),
        count_if(F.datediff(T, L) <= 180).alias("_preserved"),
        count_if(L >= F.date_sub(T, 10)).alias("active_customer_count"),
        count_if((G >= F.trunc(T, "month")) & (G < T)).alias("month_of_new_customer_count"),
        count_if((L >= F.date_sub(T, 180)) & (L < F.date_sub(T, 90))).alias("sleep_customer_count"),
        count_if(L < F.date_sub(T, 270)).alias("lose_customer_count"),
        count_if(F.col("first_sender_id").isNotNull()).alias("customer_bill_count"),
        F.sum(F.when(F.col("first_sender_id").isNotNull(), F.col("total_amount"))).alias("_amount"),
        F.sum(F.when(F.col("first_sender_id").isNotNull(), F.col("total_count"))).alias("_bills"),
    )
    return agg.select(
        F.lit(as_of.strftime("%Y%m%d")).alias("id"),
        "customer_count",
        "addition_customer_count",
        F.try_divide(F.col("_preserved").cast("double"), F.col("customer_count").cast("double")).alias("preserve_rate"),
        "active_customer_count",
        "month_of_new_customer_count",
        "sleep_customer_count",
        "lose_customer_count",
        "customer_bill_count",
        F.try_divide(F.col("_amount").cast("double"), F.col("_bills").cast("double")).alias("customer_avg_amount"),
        F.try_divide(F.col("_bills").cast("double"), F.col("customer_bill_count").cast("double")).alias("avg_customer_bill_count"),
    )


# ---------------------------------------------------------------------------
# Jobs: detail table -> report table keyed by day, read back.


def _report_job(spark: SparkSession, name: str, detail: DataFrame, summarize, warehouse: str | None) -> DataFrame:
    out = table_home(spark, name, warehouse)
    stored = write_keyed_table(detail, f"{out}/detail", partition_by="day")
    return write_keyed_table(summarize(stored), f"{out}/report")


def express_bill_daily_report_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Daily express bill report over the stored express bill detail table."""
    return _report_job(spark, "express_bill_daily_report",
                       details.express_bill_detail(mirror_for(spark, source_dir)), express_bill_summary, warehouse)


def waybill_daily_report_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Daily waybill report over the stored waybill detail table."""
    return _report_job(spark, "waybill_daily_report", details.waybill_detail(mirror_for(spark, source_dir)), waybill_summary, warehouse)


def warehouse_daily_report_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Daily transport record report over the stored warehouse detail table."""
    return _report_job(spark, "warehouse_daily_report",
                       details.warehouse_detail(mirror_for(spark, source_dir, *details.WAREHOUSE_TABLES)), warehouse_summary, warehouse)


def dot_vehicle_daily_report_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Daily outlet vehicle report over the stored outlet vehicle detail table."""
    detail, _ = details.dot_vehicle_detail(mirror_for(spark, source_dir))
    return _report_job(spark, "dot_vehicle_daily_report", detail, dot_vehicle_summary, warehouse)


def warehouse_vehicle_daily_report_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Daily warehouse vehicle report over the stored warehouse vehicle detail table."""
    detail, _ = details.warehouse_vehicle_detail(mirror_for(spark, source_dir))
    return _report_job(spark, "warehouse_vehicle_daily_report", detail, warehouse_vehicle_summary, warehouse)


CUSTOMER_KPI_AS_OF = dt.date(2026, 7, 1)


def customer_kpi_report_job(spark: SparkSession, source_dir: str, as_of: dt.date = CUSTOMER_KPI_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Customer KPI row for ``as_of`` over the stored customer detail table, upserted by id."""
    out = table_home(spark, "customer_kpi_report", warehouse)
    stored = write_keyed_table(details.customer_detail(mirror_for(spark, source_dir)), f"{out}/detail")
    return upsert_rows(customer_summary(stored, as_of), f"{out}/report")
