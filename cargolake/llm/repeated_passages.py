"""Removal of passages that were seen before: every byte of a 100-byte string that also starts earlier in the corpus.

All strings of 100 bytes that hold the same lowest-hashed short string, their anchor, form one stretch of a document.
Equal strings have equal anchors at the same place, so only stretches whose anchor occurs twice are looked at again.
Where a whole stretch is repeated, its first place is enough to decide; only stretches that differ around the same
anchor are cut into groups of a few strings, and those again into single strings. All comparisons are minima per key, which combine before the
shuffle, so a passage that a third of all documents share is no heavier than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.shingles import mixed, powers
from cargolake.llm.tables import read_table, stored
from cargolake.llm.word_bpe import text_slices

LENGTH = 100
ANCHOR = 24
GROUPS = (8, 1)
SLICE_BYTES = 500_000

_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
PLACE = ["doc_id", "row", "start"]
PARTS = "doc_id bigint, row bigint, found array<struct<core: bigint, whole: bigint, start: int, strings: int, lead: int>>"


class HashedTexts:
    """Many texts in one array of bytes, with hashes of any of their substrings."""

    def __init__(self, texts: list[str]):
        parts = [t.encode() for t in texts]
        self.ends = np.cumsum([0, *map(len, parts)])
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        power, self.inverse = powers(1 << max(3, len(data).bit_length()))
        self.total = np.append(np.uint64(0), np.cumsum(_BYTES[data] * power[: len(data)], dtype=np.uint64))

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.total[stops] - self.total[starts]) * self.inverse[starts])

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text number, first start, number of strings and anchor place of each stretch."""
        n = int(self.ends[-1])
        if n < LENGTH:
            return (np.zeros(0, np.int64),) * 4
        grams = np.arange(n - ANCHOR + 1)
        low = (self.hashes(grams, grams + ANCHOR) << np.uint64(32)) | grams.astype(np.uint64)
        reach, width = LENGTH - ANCHOR + 1, 1
        while width < reach:  # the lowest of ever longer runs
            step = min(width, reach - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        owner = np.searchsorted(self.ends, np.arange(n - LENGTH + 1), "right") - 1
        inside = np.flatnonzero(np.arange(n - LENGTH + 1) + LENGTH <= self.ends[owner + 1])
        anchors, owner = (low[inside] & np.uint64(2**32 - 1)).astype(np.int64), owner[inside]
        first = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]))[: len(inside)])
        return owner[first], inside[first], np.diff(np.append(first, len(inside))), anchors[first]


def _lists(owner: np.ndarray, texts: int, **columns: np.ndarray) -> pa.Array:
    """One list of structs for each text."""
    at = np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], names=list(columns)))


def _stretches(docs: DataFrame) -> DataFrame:
    """All stretches as parts of documents.

    A part has ``doc_id, row``, its first ``start``, its number of ``strings``, the distance ``lead`` from there to the anchor,
    and hashes of the bytes that all its strings share (``core``) and of all its bytes (``whole``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, SLICE_BYTES):
            hashed = HashedTexts(texts)
            owner, start, strings, anchor = hashed.stretches()
            found = _lists(
                owner, len(texts), core=hashed.hashes(anchor, anchor + ANCHOR).view(np.int64),
                whole=hashed.hashes(start, start + strings + LENGTH - 1).view(np.int64) ^ (anchor - start),
                start=(start - hashed.ends[owner]).astype(np.int32), strings=strings.astype(np.int32), lead=(anchor - start).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], found], names=["doc_id", "row", "found"])

    return docs.select("doc_id", "row", "text").mapInArrow(run, PARTS).select("doc_id", "row", F.inline("found"))


def _cut(docs: DataFrame, size: int) -> DataFrame:
    """Smaller parts of those listed in the column ``wanted``: up to ``size`` strings whose distances to the anchor go together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, SLICE_BYTES):
            hashed, wanted = HashedTexts(texts), part.column(2)
            listed = wanted.flatten()
            column = lambda name: listed.field(name).to_numpy().astype(np.int64)
            owner, counts = np.repeat(np.arange(len(texts)), wanted.value_lengths().to_numpy(zero_copy_only=False)), column("strings")
            inner = np.arange(int(counts.sum())) - np.repeat(counts.cumsum() - counts, counts)
            group = (np.repeat(column("lead"), counts) - inner) // size
            first = np.flatnonzero((inner == 0) | np.append(True, group[1:] != group[:-1])[: len(inner)])
            strings, source = np.diff(np.append(first, len(inner))), np.repeat(np.arange(len(counts)), counts)[first]
            owner, inner, group = owner[source], inner[first], group[first]
            start = column("start")[source] + inner
            lead, begin = column("lead")[source] - inner, start + hashed.ends[owner]
            last = begin + lead - group * size  # the last start that a full group would have
            found = _lists(
                owner, len(texts), core=hashed.hashes(last, last - size + 1 + LENGTH).view(np.int64) ^ group,
                whole=hashed.hashes(begin, begin + strings + LENGTH - 1).view(np.int64) ^ lead,
                start=start.astype(np.int32), strings=strings.astype(np.int32), lead=lead.astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), found], names=["doc_id", "row", "found"])

    return docs.select("doc_id", "row", "wanted", "text").mapInArrow(run, PARTS).select("doc_id", "row", F.inline("found"))


def _compared(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parts that repeat an earlier one as a whole, and the first ones of those that differ around the same core."""
    place = F.struct(*PLACE)
    cores = parts.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("differ")).where("n > 1").select("core", "differ")
    again = stored(parts.join(stored(cores, "cores"), "core"), "parts")
    firsts = stored(again.groupBy("core", "whole").agg(F.min(place).alias("first"), *[F.first(c).alias(c) for c in ("strings", "lead", "differ")]), "firsts")
    copies = again.join(firsts.select("core", "whole", "first"), ["core", "whole"]).where(place != F.col("first")).select("row", "start", "strings")
    return copies, firsts.where("differ").select(F.col("first.row").alias("wanted_row"), F.col("first.start").alias("start"), "strings", "lead")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``row, start, strings``: runs of starts at which a string of ``LENGTH`` bytes begins that also begins earlier.

    ``docs`` has ``doc_id`` (long), ``row`` (a number that tells rows apart and orders those of one id) and ``text``.
    """
    found, open_ = _compared(_stretches(docs))
    for size in GROUPS:
        wanted = open_.groupBy("wanted_row").agg(F.sort_array(F.collect_list(F.struct("start", "strings", "lead"))).alias("wanted"))
        parts = stored(_cut(docs.join(wanted, F.col("row") == F.col("wanted_row")), size), f"groups-{size}")
        copies, open_ = _compared(parts)
        found = found.unionByName(copies)
    return found


def _kept(text: str, runs: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The bytes of a text outside all runs of repeated strings, and the number of removed spans."""
    data = text.encode()
    change = np.zeros(len(data) + 1, dtype=np.int64)
    if runs:
        starts, strings = np.array(runs).T
        np.add.at(change, starts, 1)
        np.add.at(change, starts + strings + LENGTH - 1, -1)
    covered = change[:-1].cumsum() > 0
    spans = int((np.diff(np.append(0, covered.astype(np.int8))) == 1).sum())
    return np.frombuffer(data, dtype=np.uint8)[~covered].tobytes(), spans


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes ``kept``.

    NULL texts are empty; texts shorter than ``LENGTH`` bytes stay whole. Among rows with one id the row number decides
    which is earlier; NULL ids come first. ``docs`` must be a stored table, whose row numbers do not change.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    # Of equal texts only the first is searched; the others are repeated from their first string to their last.
    texts = stored(rows.select("doc_id", "row", F.octet_length("text").alias("size"), F.unhex(F.sha2("text", 256)).alias("sha")), "text-hashes")
    own = F.struct("doc_id", "row")
    leaders = texts.where(F.col("size") >= LENGTH).groupBy("sha").agg(F.min(own).alias("leader"))
    copies = stored(texts.join(leaders, "sha").where(own != F.col("leader")).select("row", F.lit(0).alias("start"), (F.col("size") - LENGTH + 1).alias("strings")), "copies")
    found = repeated_strings(rows.join(copies.select("row"), "row", "left_anti")).unionByName(copies)
    runs = found.groupBy(F.col("row").alias("run_row")).agg(F.collect_list(F.struct("start", "strings")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            kept = [_kept(t, [(r["start"], r["strings"]) for r in runs or []]) for t, runs in zip(texts, part.column(1).to_pylist())]
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(sizes, pa.int64()), pa.array([n - len(k) for n, (k, _) in zip(sizes, kept)], pa.int64()),
                pa.array([s for _, s in kept], pa.int64()), pa.array([k for k, _ in kept], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(stored(runs, "runs"), F.col("row") == F.col("run_row"), "left").select("doc_id", "runs", "text").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left of it after removing passages seen before."""
    return remove_repeated(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
