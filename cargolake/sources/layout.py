"""Stored tables on plain Parquet: keyed writes, replacement, creation and layout.

Plain Parquet has no MERGE, UPDATE or DROP COLUMN, so a changed table is
computed as a DataFrame and written whole (or per partition, with dynamic
partition overwrite). A table is never overwritten while the same job reads it:
the new content is first written to a staging folder next to the target.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def committed_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` whose write committed (they hold a ``_SUCCESS`` marker)."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if status.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(status.getPath().getName())
    return out


def committed_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column present in a committed partitioned table, from its folder names."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(p)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)]


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Removes a folder this library created earlier in the same run (staging data)."""
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def require_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Fails the write of any row whose key is NULL (checked row by row, inside the write itself)."""
    checks = [F.assert_true(F.col(k).isNotNull(), f"NULL key {k}") for k in keys]
    return df.where(reduce(and_, [c.isNull() for c in checks]))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a stored table with its declared schema (partition values keep their written type)."""
    return spark.read.schema(schema).parquet(path)


def write_keyed_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    keys: tuple[str, ...] = ("id",),
    mode: str = "overwrite",
) -> DataFrame:
    """Writes a keyed table (NULL keys fail the write) and returns it read back.

    A partitioned write is rebalanced on its partition column: adaptive execution
    groups each partition value's rows into few tasks (so each folder gets few
    files) and splits a value that holds too many rows (a peak day) into several
    tasks of the advisory size, instead of one task per value.
    """
    checked = require_keys(df, list(keys)) if keys else df
    writer_df = checked.hint("rebalance", partition_by) if partition_by else checked
    writer = writer_df.write.mode(mode)
    if partition_by:
        # The whole table is written: stale partitions of an earlier run must not survive.
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "static")
    writer.parquet(path)
    schema = T.StructType([f for f in df.schema.fields if f.name != partition_by] + (
        [df.schema[partition_by]] if partition_by else []))
    return read_stored(df.sparkSession, path, schema).select(*df.columns)


def replace_table(df: DataFrame, path: str, partition_by: str | None = None, dynamic: bool = False) -> None:
    """Replaces a stored table (or, with ``dynamic``, only the partitions present in ``df``).

    ``df`` may read ``path`` itself: it is first materialised in a staging folder
    beside the target, then copied over, then the staging folder is removed.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.__staging_{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(df.schema).parquet(staging)
    writer = staged.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)
    remove_own_path(spark, staging)


def upsert_partitioned(rows: DataFrame, path: str, schema: T.StructType, key: str = "id",
                       partition_by: str = "day", removed: DataFrame | None = None) -> None:
    """Upserts rows by key into a table partitioned by ``partition_by``, rewriting only touched partitions.

    Rows whose keys are in ``removed`` are deleted.

    Touched partitions are those of the new rows and those where the stored rows
    of the same keys live (a row whose partition value changed moves). They are
    replaced with dynamic partition overwrite; a touched partition left without
    rows is overwritten with an empty file set, so no stale copy of a moved row
    survives. The list of emptied partitions is bounded by the partitions touched.
    """
    spark = rows.sparkSession
    stored = spark.read.schema(schema).parquet(path)
    part = F.col(partition_by)
    keys = rows.select(key) if removed is None else rows.select(key).union(removed.select(key))
    moved_from = stored.join(keys, key, "left_semi").select(partition_by)
    touched = rows.select(partition_by).union(moved_from).distinct().select(part.alias("_part"))
    kept = stored.join(touched, part.eqNullSafe(F.col("_part")), "left_semi").join(keys, key, "left_anti")
    content = kept.unionByName(rows.select(*schema.names))
    present = content.select(part.alias("_part")).distinct()
    emptied = [r._part for r in touched.join(present, "_part", "left_anti").collect()]
    replace_table(content, path, partition_by=partition_by, dynamic=True)
    data_schema = T.StructType([f for f in schema.fields if f.name != partition_by])
    for value in ("__HIVE_DEFAULT_PARTITION__" if v is None else v for v in emptied):
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")


def ensure_table(spark: SparkSession, df: DataFrame, path: str, keys: list[str], drop: tuple[str, ...] = ("op",)) -> T.StructType:
    """Creates an empty table from a DataFrame's schema if absent, keys non-nullable, minus ``drop``.

    A second call changes nothing. Returns the table's schema.
    """
    fields = [
        T.StructField(f.name, f.dataType, nullable=f.name not in keys)
        for f in df.schema.fields
        if f.name not in drop
    ]
    schema = T.StructType(fields)
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return schema


def upsert_rows(rows: DataFrame, path: str) -> DataFrame:
    """Replaces or adds rows by ``id`` in a small stored table, created on first use; returns the table."""
    spark = rows.sparkSession
    ensure_table(spark, rows, path, keys=["id"])
    stored = read_stored(spark, path, rows.schema)
    replace_table(stored.join(rows.select("id"), "id", "left_anti").unionByName(rows), path)
    return read_stored(spark, path, rows.schema)


def drop_table(spark: SparkSession, path: str) -> bool:
    """Drops a table this application created, if present. Returns whether it existed."""
    existed = path_exists(spark, path)
    remove_own_path(spark, path)
    return existed


def hash_bucket(key: F.Column, buckets: int) -> F.Column:
    """Bucket number 0..buckets-1 of a key; equal keys always share a bucket."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def range_label(value: F.Column, bounds: list) -> F.Column:
    """Label of the half-open range ``[lower, upper)`` a value falls in, given ascending split points.

    ``bounds=[100, 500]`` gives ``(,100)``, ``[100,500)`` and ``[500,)``; NULL stays NULL.
    """
    edges = [None, *bounds, None]
    label = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= F.lit(lo))
        if hi is not None:
            cond = cond & (value < F.lit(hi))
        text = f"{'[' + str(lo) if lo is not None else '('},{str(hi) + ')' if hi is not None else ')'}"
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    return F.when(value.isNotNull(), label)


def range_bounds(value: F.Column, bounds: list[int]) -> tuple[F.Column, F.Column]:
    """Lower (included) and upper (excluded) bound of the range that holds a value, given ascending split points.

    NULL stands for an open end; both are NULL for a NULL value.
    """
    splits = F.array(*[F.lit(b).cast("bigint") for b in bounds])
    lower = F.array_max(F.filter(splits, lambda b: b <= value))
    upper = F.array_min(F.filter(splits, lambda b: b > value))
    return F.when(value.isNotNull(), lower), F.when(value.isNotNull(), upper)


def write_ranges(df: DataFrame, path: str, range_by: str, bounds: list[int], hash_by: str, buckets: int) -> DataFrame:
    """Lays a table out by ranges between caller-given bounds and by hash buckets of a key; reads it back.

    The layout columns ``range_from``, ``range_to`` and ``bucket`` are folders. A range that holds much of the table is
    written by several tasks. See :func:`read_range`.
    """
    lower, upper = range_bounds(F.col(range_by), bounds)
    parts = ["range_from", "range_to", "bucket"]
    out = df.withColumns({"range_from": lower, "range_to": upper, "bucket": hash_bucket(F.col(hash_by), buckets)})
    out.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*parts).parquet(path)
    return read_stored(df.sparkSession, path, out.schema).select(*out.columns)


def read_range(table: DataFrame, range_by: str, least: int | None = None, below: int | None = None) -> DataFrame:
    """Rows of a table of :func:`write_ranges` with ``least <= range_by < below``, from the folders that can hold them."""
    value, lower, upper = F.col(range_by), F.col("range_from"), F.col("range_to")
    if least is not None:
        table = table.where((value >= least) & (upper.isNull() | (upper > least)))
    if below is not None:
        table = table.where((value < below) & (lower.isNull() | (lower < below)))
    return table


def month_range(ts: F.Column) -> F.Column:
    """Half-open monthly range label ``yyyy-MM`` of a timestamp: [first of month, first of next month)."""
    return F.date_format(F.date_trunc("month", ts), "yyyy-MM")


def write_partitioned(
    df: DataFrame,
    path: str,
    hash_by: str | None = None,
    buckets: int = 3,
    range_by: str | None = None,
) -> DataFrame:
    """Lays a table out by hash buckets of a key, by monthly half-open ranges of a time, or both; reads it back.

    The layout columns ``month`` and ``bucket`` become folders, so readers prune
    them; rows are rebalanced by the layout, so each folder gets few files and a large one is split over tasks.
    """
    out = df
    parts: list[str] = []
    if range_by:
        out = out.withColumn("month", month_range(F.col(range_by)))
        parts.append("month")
    if hash_by:
        out = out.withColumn("bucket", hash_bucket(F.col(hash_by), buckets))
        parts.append("bucket")
    (out.hint("rebalance", *parts) if parts else out).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *parts).parquet(path)
    return read_stored(df.sparkSession, path, out.select(*[c for c in out.columns if c not in parts], *parts).schema).select(*out.columns)
