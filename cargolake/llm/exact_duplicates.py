"""Exact duplicates by deterministic block naming.

A text is cut into fixed-size blocks of bytes. The distinct blocks are sorted into integer names, then adjacent
pairs of names are named in the same way, level by level, until every text has one name. Two texts of the same
level have the same name exactly when they are equal byte for byte; no step relies on hashes being free of
collisions. Only hashes and names are shuffled per document; each distinct block's content moves once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import free_name, integer_names, read_table, stored

BLOCK_BYTES = 4096


def _blocks(text: Column, block_bytes: int) -> Column:
    """Consecutive blocks of a text's UTF-8 bytes; an empty text has one empty block."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    last = F.greatest(F.octet_length(data) - 1, F.lit(0))
    starts = F.sequence(F.lit(0), F.floor(last / block_bytes).cast("int"))
    return F.transform(starts, lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes)))


def named_texts(
    docs: DataFrame,
    ids: list[str],
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    block_hash: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per row of ``docs``: the ``ids`` columns, ``text_sha256`` (binary) and the identity ``level, name``.

    NULL counts as an empty text. Rows with equal or NULL ids stay separate rows. ``block_hash`` only routes
    blocks to tasks; blocks that share a hash are told apart by content.
    """
    row = "row"
    carried = F.struct(*[F.col(c).alias(c) for c in ids], F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("text_sha256"))

    # 1. Distinct contents per hash, in sorted order. Nearly every hash has one; only the others keep contents.
    contents = (
        docs.select(F.explode(_blocks(F.col(text), block_bytes)).alias("block"))
        .select(block_hash(F.col("block")).alias("hash"), "block")
        .groupBy("hash").agg(F.sort_array(F.collect_set("block")).alias("blocks"))
        .select("hash", F.size("blocks").alias("n"), F.posexplode("blocks").alias("clash", "block"))
    )
    known = stored(contents.select("hash", "clash", F.when(F.col("n") > 1, F.col("block")).alias("block")), "blocks")
    names = integer_names(known.select("hash", "clash"), "name")

    # 2. Every document's blocks take their names. The broadcast table holds only blocks whose 64-bit hashes
    # collide: n * n / 2**65 of n distinct blocks are expected, a few dozen for a 100 TB corpus.
    clashing = known.where(F.col("block").isNotNull()).select(
        F.col("hash").alias("clash_hash"), F.col("block").alias("clash_block"), F.col("clash").alias("clash_no"))
    blocks = (
        docs.select(F.monotonically_increasing_id().alias(row), carried.alias("doc"), _blocks(F.col(text), block_bytes).alias("blocks"))
        .select(row, "doc", F.size("blocks").alias("n"), F.posexplode("blocks").alias("pos", "block"))
        .withColumn("doc", F.when(F.col("pos") == 0, F.col("doc")))
        .withColumn("hash", block_hash(F.col("block")))
    )
    level = stored(
        blocks.join(F.broadcast(clashing), (F.col("hash") == F.col("clash_hash")) & (F.col("block") == F.col("clash_block")), "left")
        .select(row, "doc", "n", "pos", "hash", F.coalesce("clash_no", F.lit(0)).alias("clash"))
        .join(names, ["hash", "clash"])
        .select(row, "doc", "n", "pos", "name"),
        "names-0",
    )

    # 3. Adjacent pairs are named until one name is left; each level halves the number of names.
    done, depth = [], 0
    most = level.agg(F.max("n")).first()[0] or 1
    while True:
        done.append(level.where(F.col("n") == 1).select(F.lit(depth).alias("level"), "name", "doc"))
        if most == 1:
            break
        depth, most = depth + 1, (most + 1) // 2
        side = lambda k: F.coalesce(F.max(F.when(F.col("pos") % 2 == k, F.col("name"))), F.lit(-1))
        pairs = stored(
            level.where(F.col("n") > 1).groupBy(row, F.floor(F.col("pos") / 2).alias("half"))
            .agg(F.max("doc").alias("doc"), F.first("n").alias("n"), side(0).alias("left"), side(1).alias("right")),
            f"pairs-{depth}",
        )
        level = pairs.join(integer_names(pairs.select("left", "right"), "name"), ["left", "right"]).select(
            row, "doc", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.col("half").alias("pos"), "name")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select("doc.*", "level", "name")


def exact_groups(docs: DataFrame, ids: list[str], text: str = "text") -> DataFrame:
    """Every row's ids and text hash, with its group of equal texts: ``keep`` (the greatest ids), ``group_size``, ``kept``.

    NULL ids sort lowest. Rows that agree in all ids and text are the same document and are kept alike.
    """
    named = stored(named_texts(docs, ids, text), "named")
    groups = named.groupBy("level", "name").agg(
        F.max(F.struct(*ids)).alias("keep"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).withColumn("kept", F.struct(*ids).eqNullSafe(F.col("keep"))).drop("level", "name")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of every group of equal texts, the one with the greatest ``doc_id``, with all its columns.

    Of rows that also share the ``doc_id`` one stays. ``docs`` must be a stored table, whose row numbers do not change.
    """
    row = free_name(docs, "row_no")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    kept = exact_groups(numbered, ["doc_id", row]).where("kept").select(row)
    return numbered.join(kept, row, "left_semi").drop(row)


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    found = exact_groups(read_table(spark, folder, "documents"), ["doc_id"])
    return found.select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", "kept",
        F.lower(F.hex("text_sha256")).alias("text_sha256"))
