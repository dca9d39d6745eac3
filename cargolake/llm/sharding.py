"""Sharding by vector bin packing: bytes, tokens and rows are balanced jointly.

Equal texts form a group that stays together. Each group goes to the bin where the dot product of its size vector
with the bin's residual capacity is highest, large groups first. Groups too small to matter alone are first put into a
fixed number of parcels, so that the packing itself is small however many documents there are.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import order_range, read_table, running_start, shuffled_order, stored, word_count

SHARDS = 16
SINGLES = 1000
PARCELS = 8192
PIECES = 64
JOINT_SHARE = 0.8
MEASURES = ["bytes", "tokens", "rows"]


def pack(sizes: np.ndarray, bins: int) -> np.ndarray:
    """Bin of each item; ``sizes`` has one row per item and one column per measure, bytes first.

    All measures pull at first. The pull of tokens and rows fades until ``JOINT_SHARE`` of the bytes are placed, so
    that the smallest items even out the bytes.
    """
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * bins
    order = np.lexsort((np.arange(len(sizes)), -share.sum(axis=1)))
    pull = share.copy()
    pull[order, 1:] *= np.clip(1 - share[order, 0].cumsum() / bins / JOINT_SHARE, 0, 1)[:, None]
    residual = np.ones((bins, sizes.shape[1]))
    chosen = np.empty(len(sizes), dtype=np.int64)
    for i in order:
        best = int((residual @ pull[i]).argmax())
        chosen[i] = best
        residual[best] -= share[i]
    return chosen


def parcel(item: Column) -> Column:
    """Parcel of a small item by hash. Parcels differ in size, so that the smallest, packed last, even out the shards."""
    place = F.pmod(F.xxhash64(item), F.lit(2**52)) / F.lit(2.0**52)
    return F.concat(F.lit("parcel "), F.floor(F.sqrt(place) * PARCELS).cast("string"))


def pack_items(items: DataFrame, shards: int) -> DataFrame:
    """``name, shard`` for items with the columns ``item`` (string) and bytes, tokens, rows; small ones go by :func:`parcel`.

    An item is packed on its own if it holds more than one part in ``shards * SINGLES`` of any measure, which at most
    ``3 * shards * SINGLES`` items can do. So one task packs the same bounded number of rows at every size of the table.
    """

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("name", ignore_index=True)
        return pd.DataFrame({"name": rows["name"], "shard": pack(rows[MEASURES].to_numpy(dtype=float), shards)})

    totals = items.agg(*[F.sum(m).alias(m) for m in MEASURES]).first()
    single = reduce(or_, [F.col(m) > (totals[m] or 0) // (shards * SINGLES) for m in MEASURES])
    named = items.withColumn("name", F.when(single, F.col("item")).otherwise(parcel(F.col("item"))))
    return named.groupBy("name").agg(*[F.sum(m).alias(m) for m in MEASURES]).groupBy().applyInPandas(place, "name string, shard int")


def shard_documents(docs: DataFrame, ids: list[str], shards: int = SHARDS) -> DataFrame:
    """One row per document: ``ids``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``.

    Slots run from 0 without gaps in each shard. Equal texts share a shard, but a group larger than one shard's
    fair share is cut into ``PIECES`` pieces that are placed separately, or no shard could be balanced. NULL text
    has size 1 and the checksum of an empty text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            *ids, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            word_count(text).alias("tokens"), F.sha2(text, 256).alias("text_key"), shuffled_order(*map(F.col, ids)).alias("order")),
        "sizes",
    ).withColumn("salt", (F.col("order") % PIECES).cast("string"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    salted = stored(rows.groupBy("text_key", "salt").agg(
        F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")), "salted-groups")
    groups = salted.groupBy("text_key").agg(*[F.sum(m).alias(m) for m in MEASURES])
    large = groups.where(F.col("bytes") * shards > total).select("text_key")  # fewer than ``shards`` rows
    whole = groups.join(F.broadcast(large), "text_key", "left_anti").select(F.col("text_key").alias("item"), *MEASURES)
    cut = salted.join(F.broadcast(large), "text_key").select(F.concat_ws("/", "text_key", "salt").alias("item"), *MEASURES)
    placed = F.broadcast(stored(pack_items(stored(whole.unionByName(cut), "items"), shards), "placed"))  # bounded, see pack_items
    item = F.when(F.col("large_key").isNull(), F.col("text_key")).otherwise(F.concat_ws("/", "text_key", "salt"))
    sharded = (
        rows.join(F.broadcast(large.withColumnRenamed("text_key", "large_key")), F.col("text_key") == F.col("large_key"), "left")
        .withColumn("item", item)
        .join(placed.select(F.col("name").alias("item"), F.col("shard").alias("own_shard")), "item", "left")
        .withColumn("name", parcel(F.col("item"))).join(placed, "name", "left")
        .select(*ids, "size", "text_crc32", F.coalesce("own_shard", "shard").alias("shard"), "order", order_range(F.col("order")).alias("part"))
    )
    return running_start(stored(sharded, "sharded"), ["shard"], "part", ["order", *ids, "text_crc32"], F.lit(1), "slot").drop("order", "part")


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    return shard_documents(read_table(spark, folder, "documents"), ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
