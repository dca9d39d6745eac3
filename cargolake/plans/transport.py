"""Reports on days, routes and journeys: volumes per calendar day, punctuality of routes, the way of every waybill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolake.functions.dates import elapsed_ms
from cargolake.operators.relational import greatest_per_key, lookup
from cargolake.plans.details import Tables
from cargolake.plans.mirror import mirror_for


def date_spine(times: DataFrame, column: str) -> DataFrame:
    """Every ``day`` from the first day of the earliest time's month to the last day of the latest one's, and ``first_day``.

    Days without any time are included; a table without times gives no days.
    """
    bounds = times.agg(F.trunc(F.min(column), "month").alias("first_day"), F.last_day(F.max(column)).alias("last_day"))
    return bounds.where("first_day is not null").select("first_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))


def volume_calendar(bills: DataFrame, waybills: DataFrame) -> DataFrame:
    """Date attributes of every day with the bills and waybills created on it, month to date and a week earlier.

    Rows are counted by day before anything else, so what follows is as small as the calendar.
    """
    created = bills.select(F.to_date("cdt").alias("day"), F.lit(1).alias("bill"), F.lit(0).alias("waybill")).unionByName(
        waybills.select(F.to_date("cdt").alias("day"), F.lit(0).alias("bill"), F.lit(1).alias("waybill"))).where("day is not null")
    counts = created.groupBy("day").agg(F.sum("bill").alias("bills"), F.sum("waybill").alias("waybills"))
    week_later = counts.select(F.date_add("day", 7).alias("day"), F.col("bills").alias("earlier"))
    none = lambda c: F.coalesce(c, F.lit(0).cast("bigint"))
    month = Window.partitionBy(F.trunc("day", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        date_spine(counts, "day").join(counts, "day", "left").join(week_later, "day", "left")
        .withColumns({"bills": none(F.col("bills")), "waybills": none(F.col("waybills"))})
        .select(
            "day", F.date_part(F.lit("YEAROFWEEK"), F.col("day")).cast("int").alias("iso_year"), F.weekofyear("day").alias("iso_week"),
            (F.weekday("day") + 1).alias("weekday"), F.date_sub("day", F.weekday("day")).alias("week_start"),
            F.last_day("day").alias("month_end"), F.quarter("day").alias("quarter"),
            (F.dayofyear(F.make_date(F.year("day"), F.lit(12), F.lit(31))) == 366).alias("is_leap_year"),
            "bills", "waybills", F.sum("bills").over(month).alias("bills_month_to_date"),
            F.when(F.date_sub("day", 7) >= F.col("first_day"), none(F.col("earlier"))).alias("bills_week_earlier")))


def daily_volume_calendar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar without gaps over all current express bills and waybills."""
    t = mirror_for(spark, source_dir, "tbl_express_bill", "tbl_waybill")
    return volume_calendar(t.table("tbl_express_bill"), t.table("tbl_waybill"))


def _minutes(start: Column, end: Column) -> Column:
    return elapsed_ms(start, end) / 60_000


def route_punctuality(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route and month of departure: legs, arrived legs, share of late ones, mean delay and 90 percent delay.

    The 90 percent delay comes from mergeable quantile summaries, at most a ten-thousandth of the ranks off: every task
    sends one small summary per group, however many legs a route has.
    """
    delay = _minutes(F.col("predict_arrivals_dt"), F.col("actual_arrivals_dt"))
    legs = records.where("start_vehicle_dt is not null").select(
        "route_id", F.date_format("start_vehicle_dt", "yyyy-MM").alias("month"), delay.alias("delay"))
    report = legs.groupBy("route_id", "month").agg(
        F.count("*").alias("legs"), F.count("delay").alias("arrived"),
        F.avg(F.when(F.col("delay").isNotNull(), (F.col("delay") > 0).cast("double"))).alias("late_share"),
        F.avg("delay").alias("avg_delay_minutes"), F.percentile_approx("delay", 0.9, 10_000).alias("p90_delay_minutes"))
    names = routes.select("id", F.concat("start_station", "end_station").alias("route_name"))
    return lookup(report, names, "route_id", "id", {"route_name": "route_name"}).select(
        "route_id", "month", "route_name", "legs", "arrived", "late_share", "avg_delay_minutes", "p90_delay_minutes")


def route_punctuality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly punctuality of every route over all current transport records."""
    t = mirror_for(spark, source_dir, "tbl_transport_record", "tbl_route")
    return route_punctuality(t.table("tbl_transport_record"), t.table("tbl_route"))


def waybill_journeys(t: Tables) -> DataFrame:
    """Every waybill from its order to its last arrival. Legs are summed up per waybill number before the join."""
    legs = t.table("tbl_transport_record").where("pw_waybill_number is not null").groupBy("pw_waybill_number").agg(
        F.count("*").alias("legs"), F.sum("distance").alias("distance"), F.min("start_vehicle_dt").alias("first_departure"),
        F.max("actual_arrivals_dt").alias("last_arrival"), F.count("actual_arrivals_dt").alias("arrivals"))
    orders = greatest_per_key(t.table("tbl_express_bill").select("id", "express_number", "cdt"), "express_number")
    df = lookup(t.table("tbl_waybill").select("id", "waybill_number", "express_bill_number", "timeout_dt"), legs, "waybill_number",
                "pw_waybill_number", {c: c for c in ("legs", "distance", "first_departure", "last_arrival", "arrivals")})
    df = lookup(df, orders, "express_bill_number", "express_number", {"ordered_at": "cdt"})
    arrived = F.coalesce(F.col("legs") == F.col("arrivals"), F.lit(False))
    due = F.when(F.col("timeout_dt").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.col("timeout_dt").try_cast("timestamp_ntz"))
    return df.select(
        "id", "waybill_number", "ordered_at", F.coalesce("legs", F.lit(0).cast("bigint")).alias("legs"), "distance",
        "first_departure", "last_arrival", arrived.alias("arrived"),
        F.when(arrived, _minutes(F.col("first_departure"), F.col("last_arrival")).cast("bigint")).alias("transit_minutes"),
        F.when(arrived, F.col("last_arrival") > due).alias("late"))


def waybill_journey_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The journey of every current waybill."""
    return waybill_journeys(mirror_for(spark, source_dir, "tbl_waybill", "tbl_transport_record", "tbl_express_bill"))


def vehicle_utilization(t: Tables) -> DataFrame:
    """Per vehicle and month: drives, time on the road, its share of the month, and time booked on two or more drives.

    Every drive is cut at month ends. Within a month a running sum over starts and ends tells how many drives are under
    way, after those that share a second have been added up.
    """
    start, end = F.col("start_vehicle_dt"), F.coalesce("actual_arrivals_dt", "predict_arrivals_dt")
    vehicles = t.table("tbl_transport_tool").select(F.col("id").alias("transport_tool_id"), "license_plate")
    drives = t.table("tbl_transport_record").select("transport_tool_id", start.alias("start"), end.alias("end")).where(F.col("start") < F.col("end"))
    drives = drives.join(vehicles, "transport_tool_id", "left_semi")
    first, last = F.trunc("start", "month"), F.trunc(F.timestamp_add("SECOND", F.lit(-1), F.col("end")), "month")
    month_step = F.expr("interval 1 month")

    seconds = F.dayofmonth(F.last_day("month")).cast("bigint") * 86_400
    within = lambda time: elapsed_ms(F.col("month").cast("timestamp_ntz"), F.col(time)) / 1000
    parts = drives.select("transport_tool_id", "start", "end", F.explode(F.sequence(first, last, month_step)).alias("month"))
    edges = parts.select("transport_tool_id", "month", F.explode(F.array(
        F.struct(F.greatest(within("start"), F.lit(0)).cast("bigint").alias("at"), F.lit(1).alias("step")),
        F.struct(F.least(within("end"), seconds).cast("bigint").alias("at"), F.lit(-1).alias("step")))).alias("edge"))
    moments = edges.groupBy("transport_tool_id", "month", F.col("edge.at").alias("at")).agg(
        F.sum("edge.step").alias("step"), F.count_if(F.col("edge.step") == 1).alias("started"))
    in_order = Window.partitionBy("transport_tool_id", "month").orderBy("at")
    spans = moments.select("transport_tool_id", "month", "started", F.sum("step").over(in_order).alias("under_way"),
                           (F.lead("at").over(in_order) - F.col("at")).alias("seconds"))
    used = spans.groupBy("transport_tool_id", "month").agg(
        F.sum("started").alias("drives"), F.sum(F.when(F.col("under_way") >= 1, F.col("seconds"))).alias("road_seconds"),
        F.sum(F.when(F.col("under_way") >= 2, F.col("seconds"))).alias("double_booked_seconds"))

    months = drives.agg(F.sequence(F.min(first), F.max(last), month_step)).scalar()
    none = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
    return vehicles.withColumn("month", F.explode(months)).join(used, ["transport_tool_id", "month"], "left").select(
        "transport_tool_id", F.date_format("month", "yyyy-MM").alias("month"), "license_plate", none("drives"), none("road_seconds"),
        none("double_booked_seconds"), (F.coalesce("road_seconds", F.lit(0)) / seconds).alias("utilization"))


def vehicle_utilization_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly utilization of all current vehicles."""
    return vehicle_utilization(mirror_for(spark, source_dir, "tbl_transport_tool", "tbl_transport_record"))
