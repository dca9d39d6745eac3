"""Shared table helpers of the corpus operators: inputs, stored intermediates, row numbers, running totals."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Running totals and integer names are built over this many hash ranges, so that no task
# sees more than its share of one group however large the group is.
RANGES = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a source folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """Folder for stored intermediates: the session's checkpoint folder, which all executors share.

    Without that setting only a single-machine session may go on, in a temporary folder of its own.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: it cuts the lineage and survives lost executors."""
    path = f"{shared_folder(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shuffled_order(*cols: Column) -> Column:
    """A fixed pseudo-random order: non-negative 63-bit hash of the columns."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(2**63 - 1))


def order_range(order: Column) -> Column:
    """The hash range, 0 to RANGES - 1, in which a value of ``shuffled_order`` lies."""
    return F.shiftright(order, 63 - (RANGES.bit_length() - 1)).cast("int")


def integer_names(keys: DataFrame, name: str) -> DataFrame:
    """Distinct rows of ``keys`` sorted into integer names: equal rows share one, different rows never do."""
    cols = [F.col(c) for c in keys.columns]
    slot = free_name(keys, "slot")
    numbered = keys.distinct().withColumn(slot, F.pmod(F.xxhash64(*cols), F.lit(RANGES)))
    rank = F.row_number().over(Window.partitionBy(slot).orderBy(*cols)).cast("long")
    return numbered.withColumn(name, rank * RANGES + F.col(slot)).drop(slot)


def running_start(rows: DataFrame, group: list[str], part: str, order: list[str], value: Column, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the earlier rows of the same group.

    ``part`` cuts each group's order into consecutive parts. Part totals are summed first, so a hot group
    is spread over its parts instead of running through one task. ``group`` and ``part`` hold no NULLs.
    """
    total, base = free_name(rows, "part_total"), free_name(rows, "part_base")
    measure = free_name(rows, "measure")
    rows = rows.withColumn(measure, value)
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        rows.groupBy(*group, part).agg(F.sum(measure).alias(total))
        .select(*group, part, F.coalesce(F.sum(total).over(before), F.lit(0)).alias(base))
    )
    earlier = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(bases, [*group, part])
        .withColumn(out, F.col(base) + F.coalesce(F.sum(measure).over(earlier), F.lit(0)))
        .drop(base, measure)
    )
