"""Stored word index over search documents, to find them by name, address, number or remark.

One index per table lies in ``<root>/<table>``. It is partitioned by a hash of the word and sorted by word within each
file, so a search reads the row groups of its words only; the entries of a frequent word are spread over several files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake import schemas
from cargolake.plans.mirror import mirror_for
from cargolake.session import table_home
from cargolake.sources.layout import hash_bucket

# A word is a longest run of letters, marks and digits of any alphabet.
WORD = r"[\p{L}\p{M}\p{N}]+"
PARTS = 16
INDEXED_TABLES = ("tbl_express_bill", "tbl_waybill")
ENTRY = "field string, word string, id bigint, occurrences bigint, part int"


def words(text: Column) -> Column:
    """The words of a text in lower case, in order, repeated ones included."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def word_entries(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``field, word, id, occurrences`` for every word in the text columns ``fields`` of rows keyed by ``id``."""
    texts = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])).alias("t")
    found = rows.select("id", texts).select("id", "t.field", F.explode(words(F.col("t.text"))).alias("word"))
    return found.groupBy("field", "word", "id").agg(F.count("*").alias("occurrences"))


def write_index(rows: DataFrame, fields: Sequence[str], path: str) -> None:
    """Replaces the index at ``path`` by one of the given rows, so that nothing of a deleted row is left."""
    entries = word_entries(rows, fields).withColumn("part", hash_bucket(F.col("word"), PARTS))
    (entries.hint("rebalance", "part").sortWithinPartitions("part", "word", "field", "id").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("part").parquet(path))


def find(spark: SparkSession, path: str, query: str, fields: Sequence[str] = ()) -> DataFrame:
    """Ids of the rows that hold every word of ``query`` (in any of ``fields``, if given), with ``hits``, most hits first.

    A query without words finds nothing.
    """
    asked = spark.range(1).select(F.array_distinct(words(F.lit(query)))).first()[0]
    entries = spark.read.schema(ENTRY).parquet(path)
    wanted = reduce(lambda a, b: a | b, [
        (F.col("part") == hash_bucket(F.lit(w), PARTS)) & (F.col("word") == w) for w in asked], F.lit(False))
    if fields:
        wanted &= F.col("field").isin(list(fields))
    return (
        entries.where(wanted).groupBy("id").agg(F.count_distinct("word").alias("found"), F.sum("occurrences").alias("hits"))
        .where(F.col("found") == len(asked)).select("id", "hits").orderBy(F.desc("hits"), "id"))


def document_word_index_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Indexes all text columns of current express bills and waybills; returns the entries of both indexes."""
    root, t = table_home(spark, "word_index", warehouse), mirror_for(spark, source_dir, *INDEXED_TABLES)
    parts = []
    for table in INDEXED_TABLES:
        write_index(t.table(table), [c for c, kind in schemas.columns(table) if kind == "string"], f"{root}/{table}")
        entries = spark.read.schema(ENTRY).parquet(f"{root}/{table}")
        parts.append(entries.select(F.lit(table).alias("table_name"), "field", "word", "id", "occurrences"))
    return reduce(DataFrame.unionByName, parts)
