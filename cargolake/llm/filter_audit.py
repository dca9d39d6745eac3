"""What every order of applying five quality filters removes at every step.

A document fails a set of filters, its mask. Under any order it is removed by the first filter of the mask, and the
orders in which this is filter ``f`` at step ``k`` have the same first ``k`` letters. In lexicographic order (the
order of their Lehmer codes) such orders are neighbours. So each mask adds its count where an interval of ranks begins
and takes it off where the interval ends, and running sums over the 120 ranks give all results at once. Documents are
counted per mask first; nothing is worked out per document and order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolake.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SIGNS = "[#$%&*|]"
FILTERS = "ABCDE"
COUNTS = ["documents", "good", "toxic"]


def text_failures(text: Column) -> list[Column]:
    """Whether a text has too few words, too many repeated words, too many capitals, or a sign of markup or tables."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return [
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text),
        text.rlike(SIGNS),
    ]


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (language, empty for NULL) and ``mask`` of failed filters: all, good and toxic ones.

    Bit ``k`` of a mask stands for filter ``k``. The last filter removes copies: texts that a document with a smaller id
    has too. Rows that repeat an id and its text are alike. A document without labels is neither good nor toxic.
    Copies are counted together before they are compared, so a text with many copies is no more work than others.
    """
    flag = lambda name: F.coalesce(F.max(F.when(F.col(name) == 1, 1)), F.lit(0)).alias(name)
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(flag("quality"), flag("toxic"))
    mask = sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(text_failures(F.col("text")))), F.lit(0))
    rows = docs.select(
        F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content"))
    kinds = ["content", "part", "mask", "good", "toxic"]
    marked = rows.join(known, "id", "left").withColumns(
        {"good": F.coalesce("quality", F.lit(0)), "toxic": F.coalesce("toxic", F.lit(0))})
    by_id = marked.groupBy("id", *kinds).agg(F.count("*").alias("n"))
    place = F.struct(F.col("id").isNull().alias("unknown"), "id")
    copies = by_id.groupBy(*kinds).agg(F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("first"))
    first = F.min("first.place").over(Window.partitionBy("content"))
    originals = F.when(F.col("first.place").eqNullSafe(first), F.col("first.n")).otherwise(0)
    split = F.array(F.struct("mask", originals.alias("n")), F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - originals).alias("n")))
    return (
        copies.withColumn("split", split).select("part", "good", "toxic", F.inline("split")).where("n > 0")
        .groupBy("part", "mask").agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                     F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )


def removal_intervals(filters: int = len(FILTERS)) -> list[tuple[int, int, int, int]]:
    """``mask, step, start, stop`` for each mask and run of neighbouring orders that remove its documents at that step."""
    found = []
    for step in range(1, filters + 1):
        for first in permutations(range(filters), step):
            # The Lehmer code of an order counts, for each of its filters, the smaller ones that come later.
            code = [f - sum(g < f for g in first[:place]) for place, f in enumerate(first)]
            start = sum(c * factorial(filters - 1 - place) for place, c in enumerate(code))
            others = [f for f in range(filters) if f not in first]
            for chosen in range(1 << len(others)):
                mask = 1 << first[-1] | sum(1 << f for k, f in enumerate(others) if chosen >> k & 1)
                found.append((mask, step, start, start + factorial(filters - step)))
    return found


def filter_interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from the table of :func:`mask_counts`.

    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, removed earlier), ``unique_fails``
    (failing its filter only), ``good_lost``, ``toxic_lost``, and ``shapley``: what the filter removes summed over all
    orders. ``filters`` names the bits of the masks in ascending order, one letter each. An empty table gives no rows.
    """
    counts = stored(counts, "mask-counts")
    n = len(filters)
    ends = [(mask, step, rank, sign) for mask, step, start, stop in removal_intervals(n) for rank, sign in ((start, 1), (stop, -1))]
    changes = F.broadcast(counts.sparkSession.createDataFrame(ends, "mask int, step int, rank int, sign int"))
    everywhere = counts.select("part").distinct().select(
        "part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"), *[F.lit(0).cast("long").alias(c) for c in COUNTS]
    ).withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))))
    differences = (
        counts.join(changes, "mask").where(F.col("rank") < factorial(n))
        .select("part", "step", "rank", *[(F.col("sign") * F.col(c)).alias(c) for c in COUNTS])
        .unionByName(everywhere).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    by_rank = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    removed = differences.select("part", "step", "rank", *[F.sum(c).over(by_rank).alias(c) for c in COUNTS]).withColumn(
        "filter_order", F.element_at(orders, F.col("rank") + 1)).withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))

    fails = counts.select("part", "mask", "documents", F.posexplode(F.split(F.lit(filters), "(?!^)")).alias("bit", "filter"))
    failing = F.expr("shiftright(mask, bit) & 1 = 1")
    totals = fails.groupBy("part", "filter").agg(
        F.sum("documents").alias("total"), F.sum(F.when(failing, F.col("documents")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.expr("mask = shiftleft(1, bit)"), F.col("documents")).otherwise(0)).alias("unique_fails"))
    by_step = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return removed.join(totals, ["part", "filter"]).select(
        "part", "filter_order", "step", (F.col("total") - F.sum("documents").over(by_step)).alias("kept"),
        F.col("documents").alias("removed"), (F.col("failing") - F.col("documents")).alias("redundant"), "unique_fails",
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"))


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the five filters interact in each language of all documents."""
    return filter_interactions(mask_counts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
