"""A training corpus from raw documents: filter, deduplicate, mix and encode.

Every stage takes (session, documents, source folder) and returns a table that is stored before the next stage reads it.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.bpe_codec import encode_documents, encoding_digests
from cargolake.llm.exact_duplicates import drop_exact_duplicates
from cargolake.llm.near_duplicates import drop_near_duplicates
from cargolake.llm.source_mixing import mixed_documents
from cargolake.llm.tables import read_table, stored
from cargolake.llm.toxicity import drop_toxic
from cargolake.llm.word_bpe import WORD_VOCABULARY, vocabulary_file


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group that shares at least 80 percent of its five-word shingles."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their places in training, each as often as the target weight of its source asks for."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and its place in training, with checksums of the ids and of the text that they decode to."""
    ids = [c for c in ("doc_id", "training_position") if c in docs.columns]
    tokens = encode_documents(docs, ids, vocabulary_file(WORD_VOCABULARY))
    return encoding_digests(tokens, [*ids, F.col("tokens")])


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mixing", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, applied to the documents of a source folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
