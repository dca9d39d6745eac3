"""Byte-pair encoding with a backtracking encoder, and decoding with an offset table.

An Aho-Corasick automaton finds the longest token at every letter of a word. The encoder takes the longest token
that is compatible with the one before it, and steps back where none is. Two adjacent tokens are compatible when the
merge rules, applied to their letters, would give exactly these two tokens; a word's tokens are then exactly those
that merging gives, found in time linear in its length.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import read_table
from cargolake.llm.word_bpe import WORD_VOCABULARY, Numbering, WordVocabulary, map_texts, ragged, vocabulary_file

# Added to a word's last letter, so that the end of a word is part of the letter.
FINAL = 1024


class BacktrackingEncoder:
    """Exact merges of single words."""

    def __init__(self, vocabulary: WordVocabulary):
        suffix = vocabulary.suffix
        last = lambda form: form[:-1] + chr(ord(form[-1]) + FINAL)
        special = set(vocabulary.special)
        forms = {last(t[: -len(suffix)]) if t.endswith(suffix) and t != suffix else t: i for t, i in vocabulary.ids.items() if t not in special}
        self.ids, self.length = forms, {i: len(form) for form, i in forms.items()}
        self.automaton = ahocorasick.Automaton()
        for form, i in forms.items():
            self.automaton.add_word(form, i)
        self.automaton.make_automaton()
        self.shorter = {i: next((forms[form[:k]] for k in range(len(form) - 1, 0, -1) if form[:k] in forms), None) for form, i in forms.items()}
        self.rank, self.parts = {}, {}
        for r, (a, b) in enumerate(vocabulary.merges):
            pair = vocabulary.ids[a], vocabulary.ids[b]
            self.rank[pair] = r
            self.parts.setdefault(vocabulary.ids[a + b], (*pair, r))
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.known_pairs: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stand at one edge of ``token`` while it is merged, each with the rank of the merge that ends it."""
        if (token, side) not in self.edges:
            found, inner, ends = [], token, len(self.rank)
            while True:
                found.append((inner, ends))
                if inner not in self.parts:
                    break
                ends, inner = self.parts[inner][2], self.parts[inner][side]
            self.edges[token, side] = found
        return self.edges[token, side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens' letters across their border. Equal pairs merge from the left."""
        key = left, right
        if key not in self.known_pairs:
            rank, never = self.rank.get, len(self.rank) + 1
            self.known_pairs[key] = not any(
                (r := rank((x, y), never)) < x_ends and r <= y_ends
                for x, x_ends in self._edge(left, 1) for y, y_ends in self._edge(right, 0))
        return self.known_pairs[key]

    def encode(self, word: str) -> list[int]:
        """Token ids of one non-empty word in byte letters."""
        word = word[:-1] + chr(ord(word[-1]) + FINAL)
        if word in self.ids:
            return [self.ids[word]]
        # Most words need no step back: the longest tokens from left to right are compatible already.
        found = [token for _, token in self.automaton.iter_long(word)]
        known = self.known_pairs.get
        if all(known(pair) or self.compatible(*pair) for pair in zip(found, found[1:])):
            return found
        longest: list[int | None] = [None] * len(word)
        length = self.length
        for end, token in self.automaton.iter(word):
            start = end + 1 - length[token]
            if longest[start] is None or length[token] > length[longest[start]]:
                longest[start] = token
        found = []
        at, token, dead = 0, longest[0], bytearray(len(word) + 1)
        while at < len(word):
            while token is not None and (dead[at + length[token]] or (found and not self.compatible(found[-1], token))):
                token = self.shorter[token]
            if token is not None:
                found.append(token)
                at += length[token]
                token = longest[at] if at < len(word) else None
            else:
                dead[at] = 1
                token = found.pop()
                at -= length[token]
        return found


class OffsetTable:
    """All token strings in one buffer with their offsets; tokens are joined by single spaces."""

    def __init__(self, vocabulary: WordVocabulary):
        names = {i: t for t, i in [*vocabulary.ids.items(), *vocabulary.special.items()]}
        data = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.bytes = np.frombuffer(b"".join(data), dtype=np.uint8)
        self.lengths = np.array([len(d) for d in data], dtype=np.int64)
        self.starts = self.lengths.cumsum() - self.lengths

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """One string for each list of ids; ``ends`` holds where each list begins, and the end of the last one."""
        lengths = self.lengths[ids]
        data = self.bytes[ragged(self.starts[ids], lengths)].tobytes()
        at = np.append(0, lengths.cumsum())[ends]
        return pa.array([data[a : max(a, b - 1)].decode() for a, b in zip(at[:-1], at[1:])], pa.string())


def text_codec(content: str):
    """A function from texts to their token ids and decoded texts that remembers the units it has encoded."""
    vocabulary = WordVocabulary(content)
    encoder, table, units = BacktrackingEncoder(vocabulary), OffsetTable(vocabulary), Numbering()
    flat, lengths = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)

    def round_trip(texts: list[str]) -> list[pa.Array]:
        nonlocal flat, lengths
        kept = units.forget_rare()
        if len(kept) < len(lengths):
            flat = flat[ragged((lengths.cumsum() - lengths)[kept], lengths[kept])]
            lengths = lengths[kept]
            encoder.known_pairs.clear()
        numbers, ends = units.of_texts(texts)
        fresh, units.fresh = units.fresh, []
        found = []
        for unit in fresh:
            tokens: list[int] = []
            for word in vocabulary.words(unit):
                tokens += [word] if isinstance(word, int) else encoder.encode(word)
            found.append(tokens)
        flat = np.concatenate([flat, np.array([t for tokens in found for t in tokens], dtype=np.int32)])
        lengths = np.concatenate([lengths, np.array([len(tokens) for tokens in found], dtype=np.int64)])
        used = lengths[numbers]
        ids = flat[ragged((lengths.cumsum() - lengths)[numbers], used)]
        at = np.append(0, used.cumsum())[ends]
        return [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())), table.decode(ids, at)]

    return round_trip


def encode_documents(docs: DataFrame, ids: list[str], vocabulary: str) -> DataFrame:
    """``ids``, ``tokens`` (token ids) and ``decoded`` (their text) of every document under a word vocabulary.

    Both equal what the tokenizers library gives without added special tokens. NULL and empty texts have no tokens.
    """
    return map_texts(docs, ids, "tokens array<int>, decoded string", vocabulary, text_codec)


def encoding_digests(encoded: DataFrame, ids: list[str]) -> DataFrame:
    """Number of tokens and checksums of the ids and of the decoded text."""
    return encoded.select(
        *ids, F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def bpe_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with the word vocabulary."""
    return encoding_digests(encode_documents(read_table(spark, folder, "documents"), ["doc_id"], vocabulary_file(WORD_VOCABULARY)), ["doc_id"])
