"""Near duplicates by fast similarity sketching, banding and exact verification.

A sketch has a fixed number of coordinates. In every round each shingle of a document is hashed into one of them; the
coordinate keeps the smallest hash of the first round that reaches it. Later rounds reach each coordinate in turn, so
all are filled, and the share of equal coordinates of two sketches concentrates around the similarity of the sets as
if they were independent. Bands of coordinates then give the buckets in which similar sets meet.

In a bucket every set is compared with one head, the best connected set near the bucket, not with all others. What a set has in
common with its head, and the shingles that it has beyond the head, then tell which sets of different components can
still be similar, so that no group of copies is ever expanded into all its pairs. Each link is confirmed on the full
shingle sets of both texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolake.llm.components import connected_components
from cargolake.llm.shingles import mixed, shingle_sets
from cargolake.llm.tables import free_name, read_table, stored
from cargolake.llm.word_bpe import text_slices

BANDS, ROWS = 25, 5
COORDINATES = BANDS * ROWS
SIMILARITY = 80
MEMBERS = 256
COMMON = 16
SLICE_BYTES = 1_000_000


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` values for each non-empty set of hashes."""
    hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    empty = np.uint64(2**64 - 1)
    sketch = np.full((len(sets), COORDINATES), empty)
    flat = sketch.reshape(-1)
    for turn in range(2 * COORDINATES):
        value = mixed(hashes + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = (value % np.uint64(COORDINATES)).astype(np.int64) if turn < COORDINATES else turn - COORDINATES
        np.minimum.at(flat, owner * COORDINATES + place, (value >> np.uint64(8)) | np.uint64(turn << 56))
        open_ = (sketch == empty).any(axis=1)[owner]
        hashes, owner = hashes[open_], owner[open_]
        if not len(hashes):
            break
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of each sketch."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sketch), BANDS))
    for row in range(ROWS):
        keys = mixed(keys + sketch.reshape(-1, BANDS, ROWS)[:, :, row])
    return keys.view(np.int64)


def set_identity(hashes: np.ndarray) -> bytes:
    """128 bits that tell sets of hashes apart."""
    return np.array([mixed(hashes + np.uint64(k)).sum(dtype=np.uint64) for k in (1, 2)]).tobytes()


def _sketched(docs: DataFrame, doc: str) -> DataFrame:
    """Per document: its id, ``n_shingles``, ``set_id``, ``bands`` and ``bits``, one bit of each coordinate in two words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, SLICE_BYTES):
            sets = shingle_sets(texts)
            sketch = sketches(sets)
            bits = np.zeros((len(sets), 128), dtype=np.uint8)
            bits[:, :COORDINATES] = mixed(sketch) & np.uint64(1)
            words = np.packbits(bits, axis=1).view(np.int64)
            keys = pa.array(band_keys(sketch).reshape(-1))
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_identity(s) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), keys),
                pa.array(words[:, 0]), pa.array(words[:, 1])], names=["doc", "n_shingles", "set_id", "bands", "bits_a", "bits_b"])

    kind = docs.schema[doc].dataType.simpleString()
    return docs.select(F.col(doc).alias("doc"), "text").mapInArrow(
        run, f"doc {kind}, n_shingles bigint, set_id binary, bands array<bigint>, bits_a bigint, bits_b bigint")


def _may_link(similarity: int, a: str = "a", b: str = "b") -> Column:
    """Whether sets ``a`` and ``b`` can be similar enough, by their sizes and by the bits of their sketches.

    The bits of two sets at the limit differ in fewer places than asked for here with six standard deviations to spare.
    """
    share = (1 - similarity / 100) / 2
    most = math.ceil(COORDINATES * share + 6 * math.sqrt(COORDINATES * share * (1 - share)))
    differ = sum(F.bit_count(F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}"))) for bits in ("bits_a", "bits_b"))
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * F.least(n, m) >= similarity * F.greatest(n, m)) & (differ <= most)


def _compared(pairs: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """Compares the full sets of all pairs ``a, b`` of set ids. ``texts`` has a text for each set id.

    Returns ``a, b, linked``, the size ``n`` of ``b``, its number of shingles ``inside`` ``a`` and the first ``beyond`` it,
    ``COMMON`` more than two sets of this similarity can lack in common. Every ``a`` meets its partners in groups of about
    ``MEMBERS``, so a set with many partners is spread over many tasks.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS).alias("groups"))
    heads = sizes.select("a", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), F.lit(None).cast("binary").alias("b"))
    members = pairs.join(sizes, "a").select("a", F.pmod(F.xxhash64("b"), F.col("groups")).alias("group"), "b")
    rows = heads.unionByName(members).withColumn("set_id", F.coalesce("b", "a")).join(texts, "set_id").select("a", "group", "b", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, first = None, np.zeros(0, np.uint64)
        for part, texts in text_slices(batches, SLICE_BYTES):
            found = []
            for a, b, own in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), shingle_sets(texts)):
                if b is None:
                    if set_identity(own) == a:
                        head, first = a, own
                elif a == head and set_identity(own) == b:
                    beyond, n = np.setdiff1d(own, first, assume_unique=True), len(own)
                    inside = n - len(beyond)
                    linked = 100 * inside >= similarity * (len(first) + len(beyond))
                    found.append((a, b, linked, n, inside, beyond[: n - -(-similarity * n // 100) + 1 + COMMON].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], t.type) for k, t in enumerate(fields)], schema=fields)

    fields = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("linked", pa.bool_()), ("n", pa.int64()), ("inside", pa.int64()), ("beyond", pa.list_(pa.int64()))])
    return rows.repartition("a", "group").sortWithinPartitions("a", "group", F.col("b").asc_nulls_first()).mapInArrow(
        run, "a binary, b binary, linked boolean, n bigint, inside bigint, beyond array<bigint>")


def _left_over(compared: DataFrame, labels: DataFrame, similarity: int) -> DataFrame:
    """Pairs of sets with the same head, in different components, that can still be similar enough.

    The ``COMMON`` shingles that most sets have beyond their head count as the head's own. Shingles are ordered by
    whether the head has them, then by hash. The first shingles of two similar sets then overlap: either in one that
    the head lacks, or both sets lack so little of the head that their sizes show it.
    """
    counts = compared.select("a", F.explode("beyond").alias("shingle")).groupBy("a", "shingle").agg(F.count("*").alias("sets"))
    by_count = Window.partitionBy("a").orderBy(F.desc("sets"), "shingle")
    common = (
        counts.join(compared.groupBy("a").agg(F.count("*").alias("members")), "a").where(F.col("sets") * COMMON > F.col("members") + COMMON)
        .withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= COMMON)
        .groupBy("a").agg(F.collect_list("shingle").alias("common")))
    first = F.col("n") - F.ceil(similarity * F.col("n") / 100) + 1
    members = (
        compared.join(labels.select(F.col("node").alias("b"), "component"), "b", "left").withColumn("component", F.coalesce("component", "b"))
        .join(common, "a", "left").withColumn("common", F.coalesce("common", F.array().cast("array<bigint>")))
        .withColumn("beyond", F.slice(F.array_except("beyond", "common"), 1, first.cast("int")))
        .withColumn("inside", F.least("n", F.col("inside") + F.size("common"))))
    apart = (F.col("x.component") != F.col("y.component")) & _may_link(similarity, "x", "y")
    size = lambda side: F.col(f"{side}.n")
    pair = [F.greatest("x.b", "y.b").alias("a"), F.least("x.b", "y.b").alias("b")]

    beyond = members.select("a", "b", "component", "linked", "n", "n_shingles", "bits_a", "bits_b", F.posexplode("beyond").alias("place", "shingle"))
    short = lambda side: F.col(f"{side}.place") <= size(side) - F.ceil(2 * similarity * size(side) / (100 + similarity))
    shared = beyond.where("not linked").alias("x").join(beyond.alias("y"), ["a", "shingle"]).where(
        apart & F.when(size("x") <= size("y"), short("x")).otherwise(short("y")))

    most = F.floor((100 + similarity) * F.col("inside") / similarity) - F.col("n")
    least = F.ceil(similarity * F.col("n") / 100)
    reach = members.where(~F.col("linked") & (most >= least)).withColumn("other", F.explode(F.sequence(least, most)))
    inner = reach.alias("x").join(members.alias("y"), (F.col("x.a") == F.col("y.a")) & (F.col("x.other") == size("y"))).where(
        apart & ((100 + similarity) * F.least("x.inside", "y.inside") >= similarity * (size("x") + size("y"))))
    return shared.select(*pair).union(inner.select(*pair)).distinct()


def near_duplicate_groups(docs: DataFrame, doc: str = "doc_id", similarity: int = SIMILARITY) -> DataFrame:
    """``doc``, ``n_shingles`` and ``component``, the smallest ``doc`` reachable over links of ``similarity`` percent or more.

    A document without words is linked with nothing. Rows that share an id are one document with several texts. NULL ids
    sort last: they lead a component only if it has no other.
    """
    rows = stored(_sketched(docs, doc), "sketches")
    nodes = stored(
        rows.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc").alias("doc"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "bits_a", "bits_b")]), "sets")

    # Buckets with several sets. A set's degree is the number of sets that it meets in all its buckets.
    keyed = nodes.select("set_id", F.explode("bands").alias("bucket"))
    crowds = keyed.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    met = stored(keyed.join(crowds, "bucket"), "buckets")
    degrees = met.groupBy("set_id").agg(F.sum("crowd").alias("degree"))
    known = nodes.join(degrees, "set_id").select("set_id", "degree", "n_shingles", "bits_a", "bits_b")
    placed = stored(met.join(known, "set_id"), "placed")

    # Two sets in a bucket are compared directly. In larger ones every set meets the head: the best connected set that
    # shares a bucket with any of the members, so that all copies of one text get the same head.
    alone = placed.where("crowd = 2").groupBy("bucket").agg(*[
        f(F.struct("set_id", "n_shingles", "bits_a", "bits_b")).alias(side) for f, side in ((F.max, "a"), (F.min, "b"))])
    crowded, best = placed.where("crowd > 2").select("bucket", "set_id", "degree"), F.max("head").alias("head")
    heads = crowded.groupBy("bucket").agg(F.max(F.struct("degree", "set_id")).alias("head"))
    nearby = crowded.join(heads, "bucket").groupBy("set_id").agg(best)
    heads = crowded.join(nearby, "set_id").groupBy("bucket").agg(best)
    pairs = stored(
        alone.where(_may_link(similarity)).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
        .unionByName(crowded.join(heads, "bucket").select(F.col("head.set_id").alias("a"), F.col("set_id").alias("b")))
        .where("a != b").distinct(), "pairs")
    texts = stored(_texts_of(docs, doc, nodes.join(degrees, "set_id", "left_semi")), "texts")
    compared = stored(_compared(pairs, texts, similarity), "compared")
    links = compared.where("linked").select("a", "b")
    labels = stored(connected_components(links), "labels")
    late = stored(_compared(stored(_left_over(compared.join(known.withColumnRenamed("set_id", "b"), "b"), labels, similarity), "left-over"), texts, similarity).where("linked").select("a", "b"), "late-links")
    labels = connected_components(links.unionByName(late))

    grouped = stored(
        nodes.select("set_id", "doc").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id")), "grouped")
    smallest = grouped.groupBy("component").agg(F.min("doc").alias("smallest"))
    named = grouped.join(smallest, "component").select("set_id", "smallest")
    return rows.join(named, "set_id", "left").select(
        F.col("doc").alias(doc), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc")).alias("component"))


def _texts_of(docs: DataFrame, doc: str, nodes: DataFrame) -> DataFrame:
    """``set_id, text``: all texts of the document that stands for each set."""
    wanted = nodes.select("set_id", F.col("doc").alias("wanted"))
    return docs.select(F.col(doc).alias("id"), "text").join(wanted, F.col("id").eqNullSafe(F.col("wanted"))).select("set_id", "text")


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One document of every group of near duplicates, with all its columns, and every document without words.

    ``docs`` must be a stored table, whose row numbers do not change.
    """
    row = free_name(docs, "row_no")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    groups = near_duplicate_groups(numbered.select(row, "text"), row, similarity)
    return numbered.join(groups.where(F.col(row) == F.col("component")).select(row), row, "left_semi").drop(row)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of documents that share at least 85 percent of their shingles."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), "doc_id", similarity=85)
    return groups.select("doc_id", "n_shingles", F.col("component").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))
