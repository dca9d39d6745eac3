"""Token ids in files of fixed-width packed blocks, written in ascending document order.

Each id takes the minimum number of bits for the vocabulary. Eight ids fill as many bytes as an id has bits, so id
``i`` of a block lies in the group of bytes that starts at ``i // 8 * bits``; whole blocks unpack with a few numpy
operations, single ids without touching their neighbours. The files are Parquet tables with one row per block:

    part, block     place of the block in document order
    bits            width of an id
    doc_ids         the block's documents
    offsets         where each document's ids begin in the block, and their total number
    payload         the packed ids
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cargolake.llm.tables import read_table, running_start, stored
from cargolake.llm.word_bpe import record_slices, vocabulary_file, worker_state

BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
JOINED_UNITS = 200
KNOWN_UNITS = 1_200_000
BLOCK_SCHEMA = "part int, block int, bits int, doc_ids array<bigint>, offsets array<int>, payload binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2**bits`` in ``bits`` bits each, least significant bit first."""
    groups = np.zeros((-(-len(ids) // 8), 8), dtype=np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits), dtype=np.uint8)
    for lane in range(8):
        for byte in range(lane * bits // 8, (lane * bits + bits - 1) // 8 + 1):
            shift = byte * 8 - lane * bits
            moved = groups[:, lane] >> np.uint64(shift) if shift >= 0 else groups[:, lane] << np.uint64(-shift)
            out[:, byte] |= moved.astype(np.uint8)
    return out.tobytes()


def unpack_ids(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block."""
    first = start // 8
    data = np.frombuffer(payload, dtype=np.uint8).reshape(-1, bits)[first : -(-stop // 8)].astype(np.uint32)
    ids = np.zeros((len(data), 8), dtype=np.uint32)
    for lane in range(8):
        for byte in range(lane * bits // 8, (lane * bits + bits - 1) // 8 + 1):
            shift = byte * 8 - lane * bits
            ids[:, lane] |= data[:, byte] << np.uint32(shift) if shift >= 0 else data[:, byte] >> np.uint32(-shift)
    return (ids & np.uint32(2**bits - 1)).reshape(-1)[start - first * 8 : stop - first * 8]


# White space as Python has it, in the notation of Arrow's regular expressions.
_WHITE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_RUN = rf"[{_WHITE}] | [{_WHITE}]|\x00"
_CUT = re.compile(r"(?<=\S)(?= \S)")


def spaced_units(texts: pa.Array) -> pa.Array:
    """The units of each text, for vocabularies in which a space belongs to the word after it.

    Texts are cut before single spaces between two other characters and between a letter and a punctuation mark, where no
    pre-token can reach across.
    """
    marked = pc.replace_substring_regex(pc.replace_substring(texts, " ", "\0 "), r"([A-Za-z])([.,;:!?])", "\\1\0\\2")
    units = pc.split_pattern(marked, "\0")
    runs = pc.match_substring_regex(texts, _RUN)
    at = np.flatnonzero(runs.to_numpy(zero_copy_only=False))
    if not len(at):
        return units
    # Where spaces stand in rows, only some of them are cuts.
    order = np.arange(len(texts))
    order[at] = len(texts) + np.arange(len(at))
    return pa.concat_arrays([units, pa.array([_CUT.split(t) for t in texts.filter(runs).to_pylist()], units.type)]).take(pa.array(order))


class UnitEncoder:
    """Token ids of many units at once.

    Units that follow each other without a pre-token across are encoded as one text. As every token of a byte-level
    vocabulary stands for a fixed number of bytes, the lengths of the units tell where each one's ids end.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.widths = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=np.int64)
        for token, n in vocabulary.items():
            self.widths[n] = len(token)
        for n, token in self.tokenizer.get_added_tokens_decoder().items():
            self.widths[n] = len(token.content.encode())

    def __call__(self, units: pa.Array) -> pa.Array:
        """A list of ids for each unit."""
        texts = units.to_pylist()
        apart = np.arange(len(texts)) % JOINED_UNITS == 0
        apart |= ~pc.match_substring_regex(units, rf"^ [^{_WHITE}]").to_numpy(zero_copy_only=False)
        apart[1:] |= ~pc.match_substring_regex(units, rf"[^{_WHITE}]$").to_numpy(zero_copy_only=False)[:-1]
        starts = [*np.flatnonzero(apart).tolist(), len(texts)]
        found = self._ids(["".join(texts[a:b]) for a, b in zip(starts, starts[1:])])
        ids = np.fromiter(chain.from_iterable(found), dtype=np.int32)
        stops = np.append(0, self.widths[ids].cumsum())
        ends = np.append(0, pc.binary_length(units).to_numpy().cumsum(dtype=np.int64))
        at = np.searchsorted(stops, ends, "right") - 1
        if (stops[at] != ends).any() or at[-1] != len(ids):
            # Not a byte-level vocabulary.
            return pa.array(self._ids(texts), pa.list_(pa.int32()))
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def text_encoder(content: str):
    """A function from an array of texts to their ids, the end id included, as one array and the documents' ends in it.

    Units stay in Arrow; only those that were not seen before become Python strings for the tokenizer.
    """
    unit_ids = UnitEncoder(content)
    known, known_ids, uses = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32())), np.zeros(0, dtype=np.int64)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal known, known_ids, uses
        if len(known) > KNOWN_UNITS:
            kept = np.sort(np.argsort(-uses, kind="stable")[: KNOWN_UNITS // 2])
            kept = kept[uses[kept] > 1]
            known, known_ids, uses = known.take(pa.array(kept)), known_ids.take(pa.array(kept)), uses[kept] // 2
        split = spaced_units(pc.fill_null(texts, ""))
        units = split.flatten()
        numbers = pc.index_in(units, value_set=known)
        new = pc.is_null(numbers)
        fresh = units.filter(new).dictionary_encode()
        numbers = pc.replace_with_mask(numbers, new, pc.add(fresh.indices, pa.scalar(len(known), pa.int32())))
        known = pa.concat_arrays([known, fresh.dictionary])
        known_ids = pa.concat_arrays([known_ids, unit_ids(fresh.dictionary)])
        used = np.bincount(numbers.to_numpy(), minlength=len(known))
        used[: len(uses)] += uses
        uses = used
        ids = known_ids.take(numbers)
        last = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))
        at = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(), dtype=np.int64))[last]
        return np.insert(ids.flatten().to_numpy(), at[1:], END_ID), at + np.arange(len(at))

    return encode


def write_packed(docs: DataFrame, vocabulary: str, name: str = "packed-tokens") -> DataFrame:
    """Encodes all documents in ascending ``doc_id`` order and writes them as packed blocks; returns the written table.

    ``END_ID`` follows every document. NULL and empty texts hold only that id. NULL ids come first.
    """
    spec = Tokenizer.from_str(vocabulary)
    bits = max(1, (spec.get_vocab_size(with_added_tokens=True) - 1).bit_length())
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = worker_state(text_encoder, shared.value), TaskContext.get().partitionId()
        for block, rows in enumerate(record_slices(batches)):
            ids, ends = encode(rows.column(1))
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([bits], pa.int32()),
                pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int32())),
                pa.array([pack_ids(ids, bits)], pa.binary())], names=["part", "block", "bits", "doc_ids", "offsets", "payload"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, BLOCK_SCHEMA), name)


def read_packed(blocks: DataFrame) -> DataFrame:
    """One row per document of a packed table: ``part, block, place``, ``doc_id`` and ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                n, ends = len(b["doc_ids"]), b["offsets"]
                ids = unpack_ids(b["payload"], b["bits"], 0, ends[-1])
                yield pa.RecordBatch.from_arrays([
                    pa.array([b["part"]] * n, pa.int32()), pa.array([b["block"]] * n, pa.int32()), pa.array(range(n), pa.int32()),
                    pa.array(b["doc_ids"], pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))],
                    names=["part", "block", "place", "doc_id", "ids"])

    return blocks.mapInArrow(run, "part int, block int, place int, doc_id bigint, ids array<int>")


def packed_digests(blocks: DataFrame) -> DataFrame:
    """Per document of a packed table: where its ids start among all ids, their number and checksum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                n, ends = len(b["doc_ids"]), np.array(b["offsets"])
                data = unpack_ids(b["payload"], b["bits"], 0, int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array([b["part"]] * n, pa.int32()), pa.array([b["block"]] * n, pa.int32()), pa.array(range(n), pa.int32()),
                    pa.array(b["doc_ids"], pa.int64()), pa.array(np.diff(ends), pa.int64()),
                    pa.array([zlib.crc32(data[x:y]) for x, y in zip(ends[:-1], ends[1:])], pa.int64())],
                    names=["part", "block", "place", "doc_id", "n_tokens", "ids_crc32"])

    rows = stored(blocks.mapInArrow(run, "part int, block int, place int, doc_id bigint, n_tokens bigint, ids_crc32 bigint"), "packed-digests")
    placed = running_start(rows.withColumn("corpus", F.lit(0)), ["corpus"], "part", ["block", "place"], F.col("n_tokens"), "start")
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as packed token ids and read back."""
    return packed_digests(write_packed(read_table(spark, folder, "documents"), vocabulary_file(BYTE_VOCABULARY)))
