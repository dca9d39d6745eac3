"""A Merkle tree over a table, with a proof for every row that it belongs to the table as it was.

The rows of every group (a language) are leaves in the order of their ids, eight of which share a parent, as do eight
parents, up to the group's root; the groups' roots are the leaves of one tree more. The octal digits of a row's rank
name its place at each level. Within blocks of ``LEVELS`` levels the digit columns are grouped away one after the other,
which nests the children of every node in it; one transform and one explode then turn a block into the proofs of its
leaves. The roots of the blocks are the leaves of the next, much smaller table of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolake.llm.tables import read_table, stored

CHILDREN = 8
LEVELS = 4
PROOF = "array<struct<before:string,after:string>>"
LANGUAGE = ["known", "language"]


def record_hash(*fields: Column) -> Column:
    """Hash of a row: each field is its byte count, a colon and its text, or a dash where it is NULL."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Adds each row's ``number`` in its group, from 0, and the group's ``total``.

    Rows are dealt out by ranges of group and order, so a large group is spread over many tasks. The table of offsets
    has one row for each range and for each group that begins within one.
    """
    dealt = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order) if group or order else rows
    placed = stored(dealt.withColumn("range", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "ranges")
    within = Window.partitionBy(*group)
    offsets = (
        placed.groupBy(*group, "range").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
        .withColumn("earlier", F.coalesce(F.sum("rows").over(within.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("total", F.sum("rows").over(within)).drop("rows"))
    return placed.join(offsets, [*group, "range"]).withColumn(
        "number", F.col("place") - F.col("first") + F.col("earlier")).drop("place", "first", "earlier", "range")


def _hashes(children: Column) -> Column:
    return F.transform(children, lambda child: child["hash"])


def _blocks(nodes: DataFrame, group: list[str], carried: list[str], levels: int) -> DataFrame:
    """Blocks of nodes with their ``hash`` and nested ``children``, from nodes with a ``hash``, ``number`` and ``total``.

    A level of the tree exists only where the group has more than one node below it.
    """
    digits = [f"digit_{level}" for level in range(levels)]
    digit = lambda level: F.floor(F.col("number") / CHILDREN**level) % CHILDREN
    rows = nodes.select(
        *group, "total", F.floor(F.col("number") / CHILDREN**levels).alias("block"), *[digit(level).cast("int").alias(name) for level, name in enumerate(digits)],
        "hash", F.struct("number", *carried).alias("children")).repartition(*group, "block")
    for level in range(levels):
        rows = rows.groupBy(*group, "block", "total", *digits[level + 1:]).agg(
            F.array_sort(F.collect_list(F.struct(F.col(digits[level]).alias("digit"), "hash", "children"))).alias("children"))
        joined = F.array_join(_hashes(F.col("children")), "")
        rows = rows.withColumn("hash", F.when(F.col("total") > CHILDREN**level, F.sha2(joined, 256)).otherwise(joined))
    return stored(rows, "blocks")


def _proofs(children: Column, above: Column, level: int) -> Column:
    """``hash, row, proof`` of every leaf below ``children``, whose parent has the proof ``above``."""

    def of_child(child: Column, place: Column) -> Column:
        beside = F.struct(
            F.array_join(_hashes(F.slice(children, 1, place)), "").alias("before"),
            F.array_join(_hashes(F.slice(children, place + 2, CHILDREN)), "").alias("after"))
        own = F.when(F.col("total") > CHILDREN**level, F.concat(F.array(beside), above)).otherwise(above)
        if level:
            return _proofs(child["children"], own, level - 1)
        return F.struct(child["hash"].alias("hash"), child["children"].alias("row"), own.alias("proof"))

    found = F.transform(children, of_child)
    return F.flatten(found) if level else found


def _leaves(blocks: DataFrame, paths: DataFrame, group: list[str], known: list[str], levels: int) -> DataFrame:
    """The leaves of all blocks with their proofs. ``paths`` has the proof of each block's own root and what is ``known`` of it."""
    return blocks.drop("hash").join(paths, [*group, "block"]).select(
        *group, *known, F.explode(_proofs(F.col("children"), F.col("proof"), levels - 1)).alias("leaf")
    ).select(*group, *known, "leaf.row.*", "leaf.hash", "leaf.proof")


def _paths(blocks: DataFrame, group: list[str], levels: int) -> DataFrame:
    """For each block its group's ``root`` and the proof of the block's root under it."""
    roots = blocks.select(*group, "block", F.ceil(F.col("total") / CHILDREN**levels).alias("total"), "hash")
    if roots.where("total > 1").isEmpty():
        return roots.select(*group, "block", F.col("hash").alias("root"), F.array().cast(PROOF).alias("proof"))
    above = _blocks(roots.withColumnRenamed("block", "number"), group, [], levels)
    return _leaves(above, _paths(above, group, levels), group, ["root"], levels).select(*group, F.col("number").alias("block"), "root", "proof")


def merkle_proofs(rows: DataFrame, group: str, order: str, leaf: str, carried: list[str], levels: int = LEVELS) -> DataFrame:
    """Every row's ``carried`` columns, its ``leaf`` hash, its group's ``subroot``, the table's ``root`` and its ``proof``.

    ``proof`` lists, from the leaf to the root, the hashes that stand before and after the row's own node, joined; see
    :func:`folded`. A NULL group comes first, NULL ids come first in their group, and rows that share an id are
    ordered by their hash. An empty table gives no rows. ``levels`` sets how large the nested blocks are, not the result.
    """
    leaves = stored(rows.select(
        F.col(group).isNotNull().alias("known"), F.coalesce(F.col(group), F.lit("")).alias("language"),
        F.col(order).alias("place_in_group"), F.col(leaf).alias("hash"), F.struct(*carried).alias("kept")), "leaves")
    blocks = _blocks(_numbered(leaves, LANGUAGE, ["place_in_group", "hash"]), LANGUAGE, ["kept"], levels)
    paths = stored(_paths(blocks, LANGUAGE, levels), "paths")
    tops = paths.select(*LANGUAGE, F.col("root").alias("hash")).distinct()
    groups = _blocks(_numbered(tops.withColumn("table", F.lit(0)), ["table"], LANGUAGE), ["table"], LANGUAGE, levels)
    summit = _leaves(groups, _paths(groups, ["table"], levels), ["table"], ["root"], levels).select(
        *LANGUAGE, "root", F.col("hash").alias("subroot"), F.col("proof").alias("above"))
    paths = paths.drop("root").join(summit, LANGUAGE).withColumn("proof", F.concat("proof", "above")).drop("above")
    return _leaves(blocks, paths, LANGUAGE, ["subroot", "root"], levels).select(
        "kept.*", F.col("hash").alias(leaf), "subroot", "root", "proof")


def proof_digest(proof: Column) -> Column:
    """One hash of all sibling hashes of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def merkle_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and whether each one still leads to its root after every third lost its capitals."""
    docs = read_table(spark, folder, "documents")
    capitals = "".join(map(chr, range(65, 91)))
    fields = lambda text: [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [text]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found = F.when(changed, record_hash(*fields(F.translate("text", capitals, capitals.lower()))))
    rows = docs.select("doc_id", "lang", record_hash(*fields(F.col("text"))).alias("leaf"), found.alias("found"))
    proofs = merkle_proofs(rows, "lang", "doc_id", "leaf", ["doc_id", "found"])
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.coalesce("found", "leaf"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
