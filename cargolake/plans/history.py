"""Version history of mirrored rows, and joins to values as they stood at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolake.operators import decode
from cargolake.plans.mirror import OGG_TOPICS
from cargolake.sources.topics import read_topic

VERSION_COLUMNS = ["table_name", "id", "version", "seq", "valid_from", "valid_to", "is_current", "image"]


def row_versions(changes: DataFrame) -> DataFrame:
    """One row per insert or update of a row, valid until the row's next change.

    ``changes`` has ``table_name, id, seq, op, op_ts, image``. Changes that share a position are one. A delete ends the
    version before it and is none itself, so the current versions are the current rows. One shuffle by row serves the
    removal of copies and all windows.
    """
    by_position = Window.partitionBy("table_name", "id").orderBy("seq")
    at = F.col("op_ts").try_cast("timestamp_ntz")
    is_version = F.col("op") != "delete"
    return (
        changes.where(F.col("id").isNotNull() & F.col("seq").isNotNull())
        .withColumn("repeated", F.col("seq").eqNullSafe(F.lag("seq").over(by_position))).where("not repeated")
        .withColumn("version", F.sum(is_version.cast("bigint")).over(by_position.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("valid_from", at)
        .withColumn("valid_to", F.lead(at).over(by_position))
        .withColumn("is_current", F.lead("seq").over(by_position).isNull())
        .where(is_version).select(*VERSION_COLUMNS)
    )


def values_at(facts: DataFrame, versions: DataFrame, key: str, time: str, columns: Sequence[str]) -> DataFrame:
    """Facts with values of the row that ``key`` refers to, as it stood at ``time``.

    ``versions`` is the history of one table; ``columns`` are taken from its images as text, under their own names.
    They are NULL where the row did not exist at that time. A version holds from its first moment to just before the next.
    """
    then = versions.select(
        F.col("id").alias("_id"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
        *[F.col("image").getItem(c).alias(c) for c in columns])
    valid = (F.col(key) == F.col("_id")) & (F.col(time) >= F.col("_from")) & (F.col("_to").isNull() | (F.col(time) < F.col("_to")))
    return facts.join(then, valid, "left").drop("_id", "_from", "_to")


def row_version_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of the rows of the GoldenGate tables, from the retained base load and changes."""
    records = [read_topic(spark, source_dir, name) for name in OGG_TOPICS]
    changes = decode.known_tables(decode.ogg_changes(records[0].unionByName(records[1])))
    return row_versions(changes.select("table_name", "id", "seq", "op", "op_ts", "image"))
