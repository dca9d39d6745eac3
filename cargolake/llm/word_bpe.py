"""Shared parts of the byte-pair operators on a word vocabulary (tokenizer JSON with an end-of-word suffix).

Texts are cut at single spaces into units. White space never joins two tokens of such a vocabulary, so a unit's
tokens do not depend on its neighbours and each distinct unit is worked out once per worker.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"
SLICE_BYTES = 4_000_000
KNOWN_UNITS = 600_000


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordVocabulary:
    """Vocabulary, merge ranks and pre-tokenization of a word-level byte-pair tokenizer."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.suffix: str = spec["model"]["end_of_word_suffix"]
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # Python's \s also holds four control characters that are no white space to the tokenizer.
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self._normalize = Tokenizer.from_str(content).normalizer.normalize_str
        self._letters = byte_letters()

    def _words(self, text: str) -> list[str]:
        if text.isascii() and text.isprintable():
            return self._split.findall(text.lower())
        letters = self._letters
        return ["".join([letters[b] for b in w.encode()]) for w in self._split.findall(self._normalize(text))]

    def words(self, unit: str) -> list[str | int]:
        """Pre-tokens of a unit in byte letters; special tokens appear as their ids."""
        if "<|" not in unit:
            return self._words(unit)
        out: list[str | int] = []
        for part in self._special_split.split(unit):
            if part in self.special:
                out.append(self.special[part])
            else:
                out += self._words(part)
        return out


class Numbering(dict):
    """Numbers units in order of first use; ``fresh`` holds the units added since it was last emptied."""

    def __init__(self):
        self.fresh: list[str] = []
        self.uses = np.zeros(0, dtype=np.int64)

    def __missing__(self, unit: str) -> int:
        self[unit] = number = len(self)
        self.fresh.append(unit)
        return number

    def split(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def of_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all units of all texts in one array, and where each text begins in it (one entry more than texts)."""
        split = list(map(self.split, texts))
        ends = np.cumsum([0, *map(len, split)])
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=ends[-1])
        used = np.bincount(numbers, minlength=len(self))
        used[: len(self.uses)] += self.uses
        self.uses = used
        return numbers, ends

    def forget_rare(self) -> np.ndarray:
        """Once there are more than ``KNOWN_UNITS`` units, keeps the more frequent ones, at most half as many.

        Returns the former numbers of the units that stay, in the order of their new numbers.
        """
        if len(self) <= KNOWN_UNITS:
            return np.arange(len(self))
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: KNOWN_UNITS // 2])
        kept = kept[self.uses[kept] > 1]
        units = list(self)
        self.clear()
        self.update((units[k], n) for n, k in enumerate(kept.tolist()))
        self.uses = self.uses[kept] // 2
        return kept


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of consecutive runs: ``lengths[i]`` indices from ``starts[i]`` on, for every i."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def record_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that their last column, the text, holds about ``slice_bytes`` at most."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            limit = (sizes[start - 1] if start else 0) + slice_bytes
            stop = max(start + 1, int(np.searchsorted(sizes, limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The same pieces with their texts as a list; NULL texts are empty."""
    for part in record_slices(batches, slice_bytes):
        yield part, [t or "" for t in part.column(part.num_columns - 1).to_pylist()]


def map_texts(docs: DataFrame, ids: list[str], schema: str, content: str, work: Callable[[str], Callable]) -> DataFrame:
    """``ids`` and the columns of ``schema`` for every row, computed from lists of texts.

    ``work(content)`` gives the function from a list of texts to a list of Arrow arrays, one per column of
    ``schema``. It is made once per Python worker and may keep what it has learned between calls.
    """
    shared: Broadcast = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = worker_state(work, shared.value)
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *apply(texts)], names=names)

    kept = docs.select(*ids)
    names = [*ids, *[c.split()[0] for c in schema.split(", ")]]
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [schema])
    return docs.select(*ids, F.col("text").alias("whole_text")).mapInArrow(run, fields)


_state: dict[tuple, Any] = {}


def worker_state(make: Callable, *given: Any) -> Any:
    """``make(*given)``, kept by the Python worker until it needs other state.

    Workers outlive the step that they were started for. What an earlier step has learned is let go before new state
    is made, so a worker never holds that of two steps.
    """
    key = (make, *given)
    if key not in _state:
        forget_state()
        _state[key] = make(*given)
    return _state[key]


def forget_state() -> None:
    """Frees what ``worker_state`` keeps in this Python worker."""
    _state.clear()
