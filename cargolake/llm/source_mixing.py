"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight that changes linearly from the start of training to its end. The integral of the
weight sets how many words the mix takes from the source; the share of the integral reached by time ``t`` is the
source's cumulative demand. A document's place in its source's fixed pseudo-random order is a number of words,
and the time at which the cumulative demand reaches that number is the document's training position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolake.llm.tables import free_name, order_range, read_table, running_start, shuffled_order, stored, word_count

MAX_REPEATS = 3
CYCLE_WEIGHTS = (5.0, 2.0, 1.0)
TILT = 0.5
SPREAD = 64


def cyclic_schedule(sources: DataFrame, weights: tuple[float, ...] = CYCLE_WEIGHTS, tilt: float = TILT) -> DataFrame:
    """Weights dealt to the sources in code point order (NULL last), repeating.

    The first weight of the cycle fades by ``tilt`` over training, the last one grows by it; the mean stays.
    ``sources`` has one row per source: ``source_key`` (never NULL) and ``no_source``.
    """
    place = (F.row_number().over(Window.orderBy("no_source", "source_key")) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), place + 1)
    lean = F.when(place == 0, tilt).when(place == len(weights) - 1, -tilt).otherwise(0.0)
    return sources.select("source_key", "no_source", (weight * (1 + lean)).alias("start_weight"), (weight * (1 - lean)).alias("end_weight"))


def source_targets(sizes: DataFrame, schedule: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: shares by mean weight, at most ``max_repeats`` times the source's size.

    What a full source cannot take is shared again among the others by weight. Sorting the sources by the level at
    which they fill up gives that result in one pass. One row per source; all weights are positive.
    """
    cap, weight = F.col("source_size") * float(max_repeats), (F.col("start_weight") + F.col("end_weight")) / 2
    by_fill = Window.orderBy("fills_at", "no_source", "source_key")
    filled = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.join(schedule, ["source_key", "no_source"])
        .withColumns({"cap": cap, "weight": weight}).withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"])
        .select("source_key", "no_source", "source_size", "start_weight", "end_weight",
                F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _time_of(share: Column) -> Column:
    """Time in 0 to 1 at which a source's linear weight has covered ``share`` of its integral."""
    start, end = F.col("start_weight"), F.col("end_weight")
    area = share * (start + end) / 2
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(2 * area, start + F.sqrt(start * start + 2 * (end - start) * area)), F.lit(0.0)))


def _with_source(rows: DataFrame, sources: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with what ``sources`` tells of their source in one row each, joined by ``SPREAD`` parts of every source.

    So a source that holds much of the table is no single join key.
    """
    parts = sources.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("spread", F.pmod("number", F.lit(SPREAD)).cast("int")).join(parts, [*key, "spread"]).drop("spread")


def _nearest_fit(placed: DataFrame, key: list[str], max_repeats: int) -> DataFrame:
    """Adds or removes one copy of one row per source where that brings the source closer to its target.

    Rows are told apart by their ``number``, so that rows which repeat an id do not all change.
    """
    gaps = placed.groupBy(*key).agg((F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
    possible = F.when(F.col("gap") > 0, F.col("copies") < max_repeats).otherwise(F.col("copies") > 0)
    left = F.abs(F.abs("gap") - F.col("size"))
    best = (
        _with_source(placed, gaps, key).where(possible & (left < F.abs("gap")))
        .groupBy(*key).agg(F.min(F.struct(left.alias("left"), "order", "number", F.signum("gap").cast("int").alias("step"))).alias("best"))
        .select(F.col("best.number").alias("number"), F.col("best.step").alias("step"))
    )
    return placed.join(best, "number", "left").withColumn("copies", F.col("copies") + F.coalesce("step", F.lit(0))).drop("step")


def mix_sources(docs: DataFrame, ids: list[str], schedule=cyclic_schedule, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: ``ids``, ``size`` in words, its source's ``source_size`` and ``target``, ``positions``.

    ``positions`` holds the training position (0 to 1) of each copy that the mix takes, none if it takes no copy.
    A copy is taken if its middle word lies below the target, so a source misses its target by half a document at
    most; one more or one less copy of the best fitting document then narrows the gap. NULL sources form one source; texts without words have size 0. The order depends on ``ids`` only, so
    reruns agree; an empty table gives an empty result.
    """
    rows = stored(
        docs.select(*ids, F.monotonically_increasing_id().alias("number"), F.coalesce("source", F.lit("")).alias("source_key"), F.col("source").isNull().alias("no_source"),
                    word_count(F.col("text")).alias("size")),
        "sizes",
    )
    key = ["source_key", "no_source"]
    sizes = stored(rows.groupBy(*key).agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = source_targets(sizes, schedule(sizes.select(*key)), max_repeats)
    ordered = rows.withColumn("order", shuffled_order(*map(F.col, ids))).withColumn("part", order_range(F.col("order")))
    started = running_start(ordered, key, "part", ["order", *ids, "size", "number"], F.col("size"), "start")
    placed = _with_source(started, targets, key)
    middle = F.col("start") + F.col("size") / 2
    copies = F.when(F.col("source_size") == 0, 1).otherwise(
        F.greatest(F.lit(0), F.least(F.lit(max_repeats), F.floor(F.try_divide(F.col("target") - middle, F.col("source_size"))) + 1)))
    placed = _nearest_fit(stored(placed.withColumns({"middle": middle, "copies": copies.cast("int")}), "placed"), key, max_repeats)
    share = lambda i: F.coalesce(F.try_divide(i * F.col("source_size") + F.col("middle"), F.col("target")), F.lit(0.0))
    times = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda i: _time_of(share(i)))
    return (
        placed.withColumn("positions", F.when(F.col("copies") > 0, times).otherwise(F.array().cast("array<double>")))
        .select(*ids, "size", "source_size", "target", "positions", "order")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The training stream: every taken copy of every document, with its columns and its ``training_position`` (0 to 1).

    Sorting by position restores the order of training, however the rows are stored.
    ``docs`` must be a stored table, whose row numbers do not change.
    """
    row, at = free_name(docs, "row_no"), free_name(docs, "training_position")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    taken = mix_sources(numbered.select(F.col(row).alias("row"), "source", "text"), ["row"]).select(
        F.col("row").alias(row), F.explode("positions").alias(at))
    return numbered.join(taken, row).orderBy(at, row).drop(row)


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the mix takes from it, sorted by first training position (untaken ones last)."""
    mixed = mix_sources(read_table(spark, folder, "documents"), ["doc_id"])
    return (
        mixed.withColumn("position", F.try_element_at("positions", F.lit(1)))
        .withColumn("taken", F.col("size") * F.size("positions"))
        .orderBy(F.col("position").asc_nulls_last(), "order", "doc_id")
        .select("doc_id", "size", "source_size", "target", "taken", "positions")
    )
