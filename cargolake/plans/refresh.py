"""Subject refresh: load -> detail -> upsert -> report -> upsert, in full or one day at a time.

A subject keeps two stored tables under a warehouse folder:

* ``<subject>_detail``, partitioned by ``day``;
* ``<subject>_daily_report``, one row per day (a small table, rewritten whole).

A daily run builds the detail rows of the previous day's facts (joined with the
full current dimensions), upserts them by id with dynamic partition overwrite
(only the touched day partitions are rewritten, including the day a changed
row moved away from) and recomputes that day's report row from the stored
detail table. A full run replaces both tables.
Both are safe to re-run: the same input gives the same tables.

Customers differ: a customer's shipping profile covers all of history, so each
run replaces their detail table and adds the KPI row of its day.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.plans import details, reports
from cargolake.plans.details import Tables
from cargolake.plans.mirror import mirror_for
from cargolake.session import new_run_dir
from cargolake.sources.layout import ensure_table, read_stored, upsert_partitioned, upsert_rows, write_keyed_table


def increment(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Facts created on the day before ``as_of``; the range predicate reaches the scan."""
    start = F.lit(f"{as_of - dt.timedelta(days=1):%Y-%m-%d} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{as_of:%Y-%m-%d} 00:00:00").cast("timestamp_ntz")
    return facts.where((F.col("cdt") >= start) & (F.col("cdt") < end))


@dataclass(frozen=True)
class Subject:
    """How to build a subject's detail table and report.

    ``facts`` names the table whose new rows make a day's increment. Without it a row's day follows from its latest
    assignment among all, so the increment is chosen by the day of the finished detail rows.
    """

    name: str
    detail: Callable[..., DataFrame]
    summary: Callable[[DataFrame], DataFrame]
    day_format: str = "%Y%m%d"
    facts: str | None = None

    def day_before(self, as_of: dt.date) -> str:
        return f"{as_of - dt.timedelta(days=1):{self.day_format}}"

    def new_rows(self, t: Tables, as_of: dt.date) -> DataFrame:
        """Detail rows of the day before ``as_of``."""
        if self.facts:
            return self.detail(t, increment(t.table(self.facts), as_of))
        return self.detail(t).where(F.col("day") == self.day_before(as_of))


EXPRESS_BILLS = Subject(
    "express_bill", details.express_bill_detail, reports.express_bill_summary, "%Y-%m-%d", facts="tbl_express_bill")
SUBJECTS = (
    EXPRESS_BILLS,
    Subject("waybill", details.waybill_detail, reports.waybill_summary, facts="tbl_waybill"),
    Subject("warehouse", details.warehouse_detail, reports.warehouse_summary, facts="tbl_transport_record"),
    Subject("dot_vehicle", lambda t: details.dot_vehicle_detail(t)[0], reports.dot_vehicle_summary),
    Subject("warehouse_vehicle", lambda t: details.warehouse_vehicle_detail(t)[0], reports.warehouse_vehicle_summary),
)


def refresh_daily(spark: SparkSession, t: Tables, warehouse: str, as_of: dt.date, subject: Subject = EXPRESS_BILLS) -> DataFrame:
    """Incremental run for the day before ``as_of``; returns the increment's detail rows as stored."""
    path = f"{warehouse}/{subject.name}_detail"
    # The increment's joins run once; the upsert reads the written rows several times.
    rows = write_keyed_table(subject.new_rows(t, as_of), f"{warehouse}/{subject.name}_increment/{uuid.uuid4().hex[:12]}")
    ensure_table(spark, rows, path, keys=["id"])
    upsert_partitioned(rows, path, rows.schema, key="id", partition_by="day")
    stored = read_stored(spark, path, rows.schema)
    upsert_rows(subject.summary(stored.where(F.col("day") == subject.day_before(as_of))), f"{warehouse}/{subject.name}_daily_report")
    return rows


def refresh_full(spark: SparkSession, t: Tables, warehouse: str, subject: Subject = EXPRESS_BILLS) -> DataFrame:
    """Full rebuild: replaces the detail table from all current facts, then rewrites every report row."""
    # Neither result reads the table it replaces, so both are written in place without staging.
    stored = write_keyed_table(subject.detail(t), f"{warehouse}/{subject.name}_detail", partition_by="day")
    return write_keyed_table(subject.summary(stored), f"{warehouse}/{subject.name}_daily_report")


def refresh_customers(spark: SparkSession, t: Tables, warehouse: str, as_of: dt.date) -> DataFrame:
    """Replaces the customer detail table and upserts the KPI row of ``as_of``; returns the detail table."""
    stored = write_keyed_table(details.customer_detail(t), f"{warehouse}/customer_detail")
    upsert_rows(reports.customer_summary(stored, as_of), f"{warehouse}/customer_kpi_report")
    return stored


DAILY_AS_OF = dt.date(2026, 6, 1)


def daily_subject_refresh_job(spark: SparkSession, source_dir: str, as_of: dt.date = DAILY_AS_OF) -> DataFrame:
    """Daily incremental run of the express bill subject for the day before ``as_of``."""
    return refresh_daily(spark, mirror_for(spark, source_dir, *details.EXPRESS_BILL_TABLES), new_run_dir(spark, "express_bill_subject"), as_of)


def full_subject_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild of the express bill subject."""
    return refresh_full(spark, mirror_for(spark, source_dir, *details.EXPRESS_BILL_TABLES), new_run_dir(spark, "express_bill_subject"))


def all_subjects_refresh_job(spark: SparkSession, source_dir: str, as_of: dt.date = DAILY_AS_OF) -> DataFrame:
    """Daily run of all six subjects for the day before ``as_of``: how many detail rows each one wrote."""
    t, warehouse = mirror_for(spark, source_dir), new_run_dir(spark, "subjects")
    written = {s.name: refresh_daily(spark, t, warehouse, as_of, s) for s in SUBJECTS}
    written["customer"] = refresh_customers(spark, t, warehouse, as_of)
    counts = [rows.agg(F.count(F.lit(1)).alias("detail_rows")).select(F.lit(name).alias("subject"), "detail_rows")
              for name, rows in written.items()]
    return reduce(DataFrame.unionByName, counts)


def refresh_vehicles(spark: SparkSession, t: Tables, warehouse: str, subject: Subject) -> DataFrame:
    """Upserts all vehicles of a subject and all its report rows, and sets assignments of unknown vehicles aside."""
    build = {"dot_vehicle": details.dot_vehicle_detail, "warehouse_vehicle": details.warehouse_vehicle_detail}[subject.name]
    detail, rejects = build(t)
    rejects.write.mode("overwrite").parquet(f"{warehouse}/{subject.name}_rejects")
    path = f"{warehouse}/{subject.name}_detail"
    ensure_table(spark, detail, path, keys=["id"])
    upsert_partitioned(detail, path, detail.schema, key="id", partition_by="day")
    return upsert_rows(subject.summary(read_stored(spark, path, detail.schema)), f"{warehouse}/{subject.name}_daily_report")


def report_measures(spark: SparkSession, warehouse: str, reports_of: dict[str, str]) -> DataFrame:
    """All stored report rows, one row per subject, report row and measure. ``reports_of`` names each subject's table."""
    parts = []
    for subject, name in reports_of.items():
        rows = spark.read.parquet(f"{warehouse}/{name}")
        measures = [F.col(c).cast("double").alias(c) for c in rows.columns if c != "id"]
        melted = rows.select(F.col("id").cast("string").alias("id"), *measures).unpivot("id", rows.columns[1:], "measure", "value")
        parts.append(melted.select(F.lit(subject).alias("subject"), "id", "measure", "value"))
    return reduce(DataFrame.unionByName, parts)


def nightly_refresh(spark: SparkSession, t: Tables, warehouse: str, as_of: dt.date) -> DataFrame:
    """Refreshes all six subjects in ``warehouse``, whose tables last from night to night; returns all report rows.

    Bills, waybills and transport records are loaded for the day before ``as_of`` only, vehicles and customers in full.
    A second run for the same day changes no table.
    """
    for subject in SUBJECTS:
        if subject.facts:
            refresh_daily(spark, t, warehouse, as_of, subject)
        else:
            refresh_vehicles(spark, t, warehouse, subject)
    refresh_customers(spark, t, warehouse, as_of)
    return report_measures(spark, warehouse, {s.name: f"{s.name}_daily_report" for s in SUBJECTS} | {"customer": "customer_kpi_report"})


def nightly_refresh_job(spark: SparkSession, source_dir: str, as_of: dt.date = DAILY_AS_OF, warehouse: str | None = None) -> DataFrame:
    """One nightly run of all six subjects."""
    return nightly_refresh(spark, mirror_for(spark, source_dir), warehouse or new_run_dir(spark, "subjects"), as_of)
