"""Waybills past their deadline that have not fully arrived, listed anew after every micro-batch of the change topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.functions.casting import to_datetime
from cargolake.operators import decode
from cargolake.session import checkpoint_dir, new_run_dir
from cargolake.sources.layout import committed_subdirs
from cargolake.streaming import mirror
from cargolake.streaming.mirror import KeyedTables, TableSink, typed_columns

WAYBILLS, LEGS = "tbl_waybill", "tbl_transport_record"
CLOCK_SCHEMA = "now timestamp_ntz"
LIST_SCHEMA = ("id bigint, waybill_number string, cid bigint, timeout_dt timestamp_ntz, overdue_minutes bigint, legs bigint, "
               "arrived_legs bigint, last_warehouse_id bigint")


def _seconds(time: Column) -> Column:
    """Seconds of a time without zone since 1970, whatever the zone of the session."""
    return F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400 + (
        F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time))


def overdue_waybills(waybills: DataFrame, legs: DataFrame, now: dt.datetime | None) -> DataFrame:
    """Waybills whose deadline lies before ``now``, unless they have legs and all of them have arrived.

    A waybill was last seen in the warehouse that its latest started leg left, or reached if that leg has arrived. Legs
    are reduced to one row for each waybill number before the join, and only waybills past their deadline take part.
    Deadlines that are no ``yyyy-MM-dd HH:mm:ss`` are left out, and so is every waybill if ``now`` is not known.
    """
    at = F.lit(now and str(now)).cast("timestamp_ntz")
    late = waybills.select("id", "waybill_number", "cid", to_datetime(F.col("timeout_dt")).alias("timeout_dt")).where(F.col("timeout_dt") < at)
    arrived = F.col("actual_arrivals_dt").isNotNull()
    driven = (
        legs.where("pw_waybill_number is not null").groupBy(F.col("pw_waybill_number").alias("waybill_number"))
        .agg(F.count("*").alias("legs"), F.count_if(arrived).alias("arrived_legs"),
             F.max_by(F.when(arrived, F.col("ew_id")).otherwise(F.col("sw_id")), F.struct("start_vehicle_dt", "id")).alias("last_warehouse_id")))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    minutes = F.floor((_seconds(at) - _seconds(F.col("timeout_dt"))) / 60).cast("bigint")
    return late.join(driven, "waybill_number", "left").where("legs is null or arrived_legs < legs").select(
        "id", "waybill_number", "cid", "timeout_dt", minutes.alias("overdue_minutes"), number("legs"), number("arrived_legs"), "last_warehouse_id")


class OverdueSink(TableSink):
    """Keeps typed waybills and transport records by id, and writes the list of overdue waybills after each micro-batch.

    Time is the latest change time of any readable record so far. Each batch stores the latest time of its own records in
    ``<root>/_clock``, so a repeated batch or a restart tells the same time. Lists lie in ``<root>/_overdue/batch=<id>``;
    the one of the greatest id is current.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        root, spark = self.tables.root, batch.sparkSession
        with self.decoded(batch, batch_id) as records:
            latest = decode.ogg_from_envelope(records).agg(F.max(F.col("op_ts").try_cast("timestamp_ntz")).alias("now"))
            latest.write.mode("overwrite").parquet(f"{root}/_clock/batch={batch_id}")
            self.tables.apply(self.changes(records).where(F.col("table_name").isin(WAYBILLS, LEGS)))
        now = spark.read.schema(CLOCK_SCHEMA).parquet(f"{root}/_clock").agg(F.max("now")).first()[0]
        found = overdue_waybills(self.tables.table(WAYBILLS), self.tables.table(LEGS), now)
        found.write.mode("overwrite").parquet(f"{root}/_overdue/batch={batch_id}")

    def read(self) -> DataFrame:
        """The current list; empty before the first micro-batch."""
        spark, folder = self.tables.spark, f"{self.tables.root}/_overdue"
        batches = [int(name.partition("=")[2]) for name in committed_subdirs(spark, folder)]
        if not batches:
            return spark.createDataFrame([], LIST_SCHEMA)
        return spark.read.schema(LIST_SCHEMA).parquet(f"{folder}/batch={max(batches)}")


def overdue_waybill_stream_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Follows the GoldenGate topic and keeps the list of overdue waybills current; returns it as the last batch left it."""
    store = root or new_run_dir(spark, "overdue_waybills")
    sink = OverdueSink(KeyedTables(spark, store, typed_columns))
    records = mirror.topic_stream(spark, source_dir, ("ogg_messages",))
    checkpoint = f"{checkpoint_dir(spark)}/overdue_waybills/{store.rstrip('/').rpartition('/')[2]}"
    mirror.run_to_end(mirror.mirror_stream(records, sink, checkpoint, "overdue_waybills"))
    return sink.read()
