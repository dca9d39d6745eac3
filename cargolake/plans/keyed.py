"""Keyed maintenance jobs on the express bill table, driven by its change log.

The change log splits at a cut-over time into a *target* (the table as of the
cut-over: latest change per id before it, deleted ids absent) and a *batch*
(all later changes). Each job applies one kind of mutation of the batch to the
target, the way a store sync would, and returns the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake import schemas
from cargolake.operators import decode, merge
from cargolake.operators.state import current_state, latest_changes, state_as_of
from cargolake.plans.ingest import EXPRESS_BILL, typed_changes
from cargolake.session import new_run_dir
from cargolake.sources.layout import replace_table, write_keyed_table
from cargolake.sources.topics import read_topic

CUT_OVER = "2026-01-01"
BILL_COLUMNS = [c for c, _ in schemas.columns(EXPRESS_BILL)]
KEYS = ["id"]


def bill_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed express bill changes (op, seq, op_ts kept); blank and bad records are skipped."""
    return typed_changes(
        decode.ogg_changes(decode.prefilter_tables(read_topic(spark, source_dir, "ogg_messages"), [EXPRESS_BILL])), EXPRESS_BILL
    ).drop(
        "kafka_partition", "kafka_offset"
    )


def split_at(changes: DataFrame, cut_over: str) -> tuple[DataFrame, DataFrame]:
    """(target state with op/seq kept, tombstones included; later changes)."""
    before = changes.where(F.col("op_ts") < cut_over)
    batch = changes.where(F.col("op_ts") >= cut_over)
    target_state = latest_changes(before.drop("op_ts"), KEYS, order="seq")
    return target_state, batch


def _target_and_batch(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    target_state, batch = split_at(bill_changes(spark, source_dir), CUT_OVER)
    return target_state, merge.visible(target_state).select(*BILL_COLUMNS), batch


def _latest_of(batch: DataFrame, ops: tuple[str, ...]) -> DataFrame:
    """Per id, the latest batch change among the given operations."""
    return latest_changes(batch.where(F.col("op").isin(*ops)).drop("op_ts"), KEYS, order="seq")


def insert_new_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adds the batch's inserted rows whose id is new; rows with an existing id are stored as rejects."""
    _, target, batch = _target_and_batch(spark, source_dir)
    inserts = _latest_of(batch.where(F.col("raw_op").isin("I", "INSERT")), ("insert",)).select(*BILL_COLUMNS)
    table, rejects = merge.insert_rows(target, inserts, KEYS)
    out = new_run_dir(spark, "insert_new_keys")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return write_keyed_table(table, f"{out}/table")


def upsert_by_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replaces or inserts whole rows by id from the batch's latest insert or update per id."""
    _, target, batch = _target_and_batch(spark, source_dir)
    rows = _latest_of(batch, ("insert", "update")).select(*BILL_COLUMNS)
    return write_keyed_table(merge.upsert(target, rows, KEYS), new_run_dir(spark, "upsert_by_key"))


PATCH_COLUMNS = ["eid", "is_collect_package_timeout", "remark", "udt"]


def update_supplied_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrites four columns of existing ids from the batch's latest update per id."""
    _, target, batch = _target_and_batch(spark, source_dir)
    patch = _latest_of(batch, ("update",)).select(*KEYS, *PATCH_COLUMNS)
    return write_keyed_table(merge.update_rows(target, patch, KEYS, PATCH_COLUMNS), new_run_dir(spark, "update_columns"))


def delete_by_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deletes the ids of the batch's delete changes (read from their before images)."""
    _, target, batch = _target_and_batch(spark, source_dir)
    doomed = batch.where(F.col("op") == "delete").select(*KEYS)
    return write_keyed_table(merge.delete_keys(target, doomed, KEYS), new_run_dir(spark, "delete_by_key"))


def apply_change_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies the whole batch (inserts, updates, deletes) by id, last change winning by log position.

    The stored state keeps tombstones with their position; the returned table is its live rows.
    """
    target_state, _, batch = _target_and_batch(spark, source_dir)
    new_state = merge.apply_changes(target_state, batch.drop("op_ts"), KEYS)
    path = new_run_dir(spark, "apply_change_log")
    stored = write_keyed_table(new_state, f"{path}/state")
    return merge.visible(stored).select(*BILL_COLUMNS)


def current_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current express bills typed by the registry (latest change per id, deletes absent)."""
    return current_state(bill_changes(spark, source_dir).drop("op_ts"), KEYS).select(*BILL_COLUMNS)


def evolve_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrites the current bills with a new ``priority`` column (default 0) and without ``remark``."""
    path = new_run_dir(spark, "evolve_columns")
    stored = write_keyed_table(current_bills(spark, source_dir), path)
    evolved = merge.evolve_columns(stored, add={"priority": ("int", 0)}, drop=["remark"])
    replace_table(evolved, path)
    return spark.read.schema(evolved.schema).parquet(path)


UPDATE_AS_OF = dt.datetime(2026, 1, 1)


def update_where_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marks overdue bills: where ``timeout_dt`` is before the as-of time and the flag is 0, set flag 1 and ``udt``."""
    bills = current_bills(spark, source_dir)
    as_of = F.lit(UPDATE_AS_OF.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    predicate = (F.col("timeout_dt") < as_of) & (F.col("is_collect_package_timeout") == 0)
    return merge.update_where(bills, predicate, {"is_collect_package_timeout": F.lit(1), "udt": as_of})


POINT_IN_TIME = "2026-01-01 00:00:00.000000"


def point_in_time_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The waybill table as it stood at a past moment, rebuilt from its change log."""
    changes = decode.ogg_changes(read_topic(spark, source_dir, "ogg_messages")).where(
        F.col("table_name") == "tbl_waybill"
    )
    return state_as_of(changes.select("id", "seq", "op", "image", "op_ts"), KEYS, "op_ts", POINT_IN_TIME).select(
        "id", "seq", "image"
    )
