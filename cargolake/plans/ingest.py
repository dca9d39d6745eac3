"""Batch jobs over the retained change topics: cleaning, decoding, routing and volume.

Each job takes a Spark session and the folder holding the retained topic tables.
They share the decoding expressions of :mod:`cargolake.operators.decode`, which
the streaming jobs use too, so batch and stream decode identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake import schemas
from cargolake.functions import cdc
from cargolake.functions.casting import to_datetime, typed_image
from cargolake.operators import decode
from cargolake.session import new_run_dir
from cargolake.sources.topics import read_topic


def _ogg(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_topic(spark, source_dir, "ogg_messages")


def _canal(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_topic(spark, source_dir, "canal_messages")


def drop_blank_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change records whose message is not blank, all columns unchanged (copies stay copies)."""
    return decode.drop_blank(_ogg(spark, source_dir))


def decode_ogg_envelopes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """GoldenGate envelopes with text-map images; undecodable records go to a rejects table."""
    records = _ogg(spark, source_dir)
    decode.rejects(decode.with_ogg_envelope(records)).write.mode("overwrite").parquet(
        new_run_dir(spark, "decode_ogg_envelopes") + "/rejects"
    )
    return decode.parse_ogg(records)


def decode_canal_envelopes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per changed CRM row with event metadata and previous values; rejects stored aside."""
    records = _canal(spark, source_dir)
    decode.rejects(decode.with_canal_envelope(records)).write.mode("overwrite").parquet(
        new_run_dir(spark, "decode_canal_envelopes") + "/rejects"
    )
    return decode.parse_canal(records)


def _parsable_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """(source, raw_table, raw_op) of every parsable record of both topics; one row per record."""
    ogg = decode.with_ogg_envelope(_ogg(spark, source_dir)).where("_parsable").select(
        F.lit("ogg").alias("source"), F.col("_env.table").alias("raw_table"), F.col("_env.op_type").alias("raw_op")
    )
    canal = decode.with_canal_envelope(_canal(spark, source_dir)).where("_parsable").select(
        F.lit("canal").alias("source"), F.col("_env.table").alias("raw_table"), F.col("_env.type").alias("raw_op")
    )
    return ogg.unionByName(canal)


def normalize_table_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw table names of both topics with their warehouse names and record counts."""
    events = _parsable_events(spark, source_dir)
    named = events.withColumn(
        "table_name",
        F.when(F.col("source") == "ogg", cdc.ogg_table_name(F.col("raw_table"))).otherwise(
            cdc.canal_table_name(F.col("raw_table"))
        ),
    )
    return named.groupBy("source", "raw_table", "table_name").agg(F.count(F.lit(1)).alias("records"))


def normalize_op_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw operation codes of both topics mapped to insert/update/delete, with record counts."""
    events = _parsable_events(spark, source_dir).withColumn("op", cdc.normalize_op(F.col("raw_op")))
    return events.groupBy("source", "raw_op", "op").agg(F.count(F.lit(1)).alias("records"))


def select_row_image_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The image each GoldenGate change carries (after, else before) with its key."""
    images = decode.row_image(decode.parse_ogg(_ogg(spark, source_dir)))
    return images.select(
        "kafka_partition", "kafka_offset", "table", "pos",
        F.col("image").getItem("id").try_cast("bigint").alias("id"), "image",
    )


BILL_TABLES = ("tbl_express_bill", "tbl_waybill")


def prefilter_bill_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of the bill tables only, chosen from the table field before any full decode."""
    return decode.prefilter_tables(_ogg(spark, source_dir), list(BILL_TABLES))


def route_by_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes the mixed GoldenGate log into one change log per registry table and counts each log.

    The log is decoded once and written once, partitioned by table; the counts are
    then read from the routed logs (heartbeats and unknown tables are not routed).
    """
    decoded = decode.parse_ogg(_ogg(spark, source_dir)).withColumn("table_name", cdc.ogg_table_name(F.col("table")))
    routed = decoded.where(F.col("table_name").isin(list(schemas.OGG_TABLES)))
    path = new_run_dir(spark, "route_by_table")
    routed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("table_name").parquet(path)
    logs = spark.read.schema(routed.schema).parquet(path)
    return logs.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("pos").alias("distinct_changes")
    )


EXPRESS_BILL = "tbl_express_bill"


def typed_changes(changes: DataFrame, table: str) -> DataFrame:
    """Typed rows of one table's changes with op, its code as sent, and seq (log position) kept."""
    return changes.where(F.col("table_name") == table).select(
        *typed_image(F.col("image"), table), "op", "seq", "kafka_partition", "kafka_offset", "op_ts", "raw_op"
    )


def typed_change_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Express bill changes as typed rows with operation and ordering position, ready to apply by key."""
    rows = typed_changes(decode.ogg_changes(_ogg(spark, source_dir)), EXPRESS_BILL)
    return rows.drop("op_ts", "raw_op")


def quarantine_bad_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-blank records of both topics that cannot be decoded, set aside in a rejects table."""
    bad = decode.rejects(decode.with_ogg_envelope(_ogg(spark, source_dir))).unionByName(
        decode.rejects(decode.with_canal_envelope(_canal(spark, source_dir)))
    )
    path = new_run_dir(spark, "quarantine") + "/rejects"
    bad.write.mode("append").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def change_volume_by_table_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct source changes and raw records per table, change day and operation."""
    decoded = decode.parse_ogg(_ogg(spark, source_dir))
    cells = decoded.select(
        cdc.ogg_table_name(F.col("table")).alias("table_name"),
        F.substring("op_ts", 1, 10).try_cast("date").alias("day"),
        cdc.normalize_op(F.col("op_type")).alias("op"),
        "pos",
    )
    return cells.groupBy("table_name", "day", "op").agg(
        F.count_distinct("pos").alias("changes"), F.count(F.lit(1)).alias("records")
    )


REFRESH_WINDOW = ("2026-06-01", "2026-06-08")


def days_touched(decoded: DataFrame, table: str, start: str, end: str) -> DataFrame:
    """Days whose detail partitions a window of changes touches, with the number of changes naming each.

    Both images of a change name a day (their ``cdt`` as ``yyyy-MM-dd``): an update
    that moves a bill to another day touches both partitions.
    """
    window = decoded.where(
        (cdc.ogg_table_name(F.col("table")) == table) & (F.col("op_ts") >= start) & (F.col("op_ts") < end)
    )
    named = window.select(
        "pos",
        F.explode(
            F.array(
                F.date_format(to_datetime(F.col("before").getItem("cdt")), "yyyy-MM-dd"),
                F.date_format(to_datetime(F.col("after").getItem("cdt")), "yyyy-MM-dd"),
            )
        ).alias("day"),
    ).where(F.col("day").isNotNull())
    return named.groupBy("day").agg(F.count_distinct("pos").alias("changes"))


def days_to_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of the express bill detail table that the changes of one week touch."""
    return days_touched(decode.parse_ogg(_ogg(spark, source_dir)), EXPRESS_BILL, *REFRESH_WINDOW)
