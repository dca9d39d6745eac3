"""Catching up a subject's stored tables with what daily runs miss.

A daily run builds the rows of one day's new facts. Later updates and deletes of those facts, and changes in the tables
joined to them, leave the stored detail rows behind. A catch-up finds the rows that differ from a full build, applies only
those, and recomputes the report rows of their days.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.plans.mirror import build_mirror, mirror_for
from cargolake.plans.refresh import EXPRESS_BILLS, Subject, refresh_full
from cargolake.session import new_run_dir
from cargolake.sources.layout import path_exists, read_stored, replace_table, upsert_partitioned, write_keyed_table

EXPRESS_BILL_SOURCES = (
    "tbl_express_bill", "tbl_customer", "tbl_consumer_address_map", "tbl_address", "tbl_pkg", "tbl_dot", "tbl_company",
    "tbl_company_dot_map", "tbl_courier", "tbl_codes")
AS_OF = dt.datetime(2026, 6, 1)


def differing_rows(stored: DataFrame, current: DataFrame) -> DataFrame:
    """What must happen to ``stored`` to make it equal ``current``: one row for each ``id`` whose rows differ.

    ``changed`` names the columns that an update changes. ``old_day`` and ``new_day`` are the days of both rows.
    """
    columns = [c for c in current.columns if c != "id"]
    side = lambda rows, name: rows.select("id", F.struct(*columns).alias(name))
    differ = lambda c: ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    changed = F.array_compact(F.array(*[F.when(differ(c), F.lit(c)) for c in sorted(columns)]))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(F.size("changed") > 0, "update")
    return (
        side(stored, "old").join(side(current, "new"), "id", "full").withColumn("changed", changed).withColumn("action", action)
        .where("action is not null")
        .select("id", "action", F.when(F.col("action") == "update", F.col("changed")).alias("changed"),
                F.col("old.day").alias("old_day"), F.col("new.day").alias("new_day")))


def catch_up(spark: SparkSession, detail: DataFrame, warehouse: str, subject: Subject = EXPRESS_BILLS) -> DataFrame:
    """Makes a subject's stored detail table equal to ``detail`` and recomputes the report rows of the days it changed.

    Returns the rows of :func:`differing_rows`. Only day partitions that hold such a row are rewritten, so a second run
    finds and writes nothing.
    """
    path, report = f"{warehouse}/{subject.name}_detail", f"{warehouse}/{subject.name}_daily_report"
    run = f"{warehouse}/{subject.name}_catch_up/{uuid.uuid4().hex[:12]}"
    # The joins behind ``detail`` run once, and what differs is written down before the table changes.
    current = write_keyed_table(detail, f"{run}/detail")
    changes = write_keyed_table(differing_rows(read_stored(spark, path, current.schema), current), f"{run}/changes")
    written = current.join(changes.where("action != 'delete'"), "id", "left_semi")
    upsert_partitioned(written, path, current.schema, removed=changes.where("action = 'delete'"))

    days = changes.select(F.explode(F.array("old_day", "new_day")).alias("day")).where("day is not null").distinct()
    fresh = subject.summary(read_stored(spark, path, current.schema).join(days, "day", "left_semi"))
    others = read_stored(spark, report, fresh.schema).join(days.withColumnRenamed("day", "id"), "id", "left_anti")
    replace_table(others.unionByName(fresh), report)
    return changes


def express_bill_detail_catch_up_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF, warehouse: str | None = None) -> DataFrame:
    """Brings the stored express bill detail table and its report up to date; tells which bills differed and how.

    Without a ``warehouse`` that holds these tables, they are first built as they stood at ``as_of``.
    """
    home = warehouse or new_run_dir(spark, "express_bill_catch_up")
    if not path_exists(spark, f"{home}/{EXPRESS_BILLS.name}_detail"):
        past = build_mirror(spark, source_dir, new_run_dir(spark, "mirror"), write_rejects=False, tables=EXPRESS_BILL_SOURCES, before=as_of)
        refresh_full(spark, past, home)
    return catch_up(spark, EXPRESS_BILLS.detail(mirror_for(spark, source_dir, *EXPRESS_BILL_SOURCES)), home)
