"""SentencePiece encoding of merge type with a backtracking encoder, and decoding with a table of pieces.

An Aho-Corasick automaton finds the longest piece at every character. The encoder takes the longest piece that is
compatible with the one before it and steps back where none is; a field of bits remembers the positions from which no
way leads on. Two adjacent pieces are compatible when merging their joined characters anew gives exactly these two.
Merging acts on neighbours only, so a text cut into compatible pieces is cut as merging would cut it.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cargolake.llm.tables import read_table
from cargolake.llm.word_bpe import Numbering, map_texts, ragged

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
UNREADABLE = "�"


def model_file(name: str, folder: str | None = None) -> bytes:
    """Content of a model file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class PieceVocabulary:
    """Pieces of a model with their scores, and the ids of single bytes."""

    def __init__(self, model: bytes):
        self.processor = p = SentencePieceProcessor(model_proto=model)
        self.names = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        self.bytes = {int(self.names[i][3:-1], 16): i for i in range(len(self.names)) if p.is_byte(i)}
        silent = {i for i in range(len(self.names)) if p.is_control(i)}
        self.unknown = p.unk_id()
        self.ids = {name: i for i, name in enumerate(self.names) if i != self.unknown and i not in silent and not p.is_byte(i)}
        self.scores = {name: p.get_score(i) for name, i in self.ids.items()}
        surface = {self.unknown: " ⁇ ", **{i: "" for i in silent}}
        self.written = [surface.get(i, name.replace(SPACE, " ")).encode() for i, name in enumerate(self.names)]
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])

    def missing(self, char: str) -> list[int]:
        """Ids of a character that is no piece: those of its bytes, or the unknown one where the model has none."""
        return [self.bytes[b] for b in char.encode()] if self.bytes else [self.unknown]


class BacktrackingPieces:
    """Exact merges of single units of text, without merging them."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary, self.scores = vocabulary, vocabulary.scores
        # Characters that occur in pieces but are none themselves stand for their bytes when nothing takes them in.
        self.pieces = set(self.scores) | {char for piece in self.scores for char in piece}
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.foreign = re.compile("[^" + re.escape("".join(sorted(p for p in self.pieces if len(p) == 1))) + "]")
        self.shorter: dict[str, str | None] = {}
        self.known: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging: always the best scored pair, the leftmost of equal ones."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether the joined characters of two adjacent pieces merge into these two; ``left`` may be empty."""
        key = left, right
        if key not in self.known:
            self.known[key] = self.merged(left + right) == ([left, right] if left else [right])
        return self.known[key]

    def _shorter(self, piece: str) -> str | None:
        """The next shorter piece that ``piece`` begins with."""
        if piece not in self.shorter:
            self.shorter[piece] = next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.pieces), None)
        return self.shorter[piece]

    def _run(self, text: str) -> list[str]:
        """Pieces of a non-empty text all of whose characters occur in pieces."""
        # Most texts need no step back: the longest pieces from left to right are compatible already.
        longest = [piece for _, (_, piece) in self.automaton.iter_long(text)]
        known, found, at, before = self.known.get, [], 0, ""
        for piece in longest:
            if not (known((before, piece)) or self.compatible(before, piece)):
                break
            found.append(piece)
            at += len(piece)
            before = piece
        if at == len(text):
            return found
        # Of the pieces that begin at one place, the automaton reports the longest one last.
        longest = {end - reach: piece for end, (reach, piece) in self.automaton.iter(text)}
        failed, piece = bytearray(len(text) // 8 + 1), longest[at]
        while at < len(text):
            while piece is not None:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and self.compatible(found[-1] if found else "", piece):
                    break
                piece = self._shorter(piece)
            if piece is not None:
                found.append(piece)
                at += len(piece)
                piece = longest.get(at)
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a normalized text."""
        ids, start = [], 0
        own, missing = self.vocabulary.ids, self.vocabulary.missing
        take = lambda run: [i for piece in run for i in ([own[piece]] if piece in own else missing(piece))]
        for foreign in self.foreign.finditer(text):
            if foreign.start() > start:
                ids += take(self._run(text[start:foreign.start()]))
            ids += missing(foreign[0])
            start = foreign.end()
        return ids + take(self._run(text[start:])) if start < len(text) else ids


class SpacedPieces(Numbering):
    """Numbers the units of normalized texts: a word with the spaces before it, or a line end.

    No piece holds a space after another character, nor a line end next to another character, so nothing merges across.
    """

    _unit = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")

    def split(self, text: str) -> list[str]:
        if "\0" in text or SPACE * 2 in text:
            return self._unit.findall(text)
        return text.replace(SPACE, "\0" + SPACE).replace("\n", "\0\n\0").split("\0")


def decoded_texts(vocabulary: PieceVocabulary, data: bytes, ends: list[int]) -> list[str]:
    """Texts from the joined bytes of their pieces. The space that encoding puts before a text goes; of broken letters
    every byte is one replacement character."""
    texts = []
    for start, end in zip(ends, ends[1:]):
        text = data[start:end].decode(errors="surrogateescape")
        texts.append(re.sub("[\udc80-\udcff]", UNREADABLE, text) if not text.isascii() else text)
    return [text[1:] if text[:1] == " " else text for text in texts]


def piece_codec(model: bytes):
    """A function from texts to their ids and decoded texts that remembers the units it has encoded."""
    vocabulary = PieceVocabulary(model)
    encoder, units = BacktrackingPieces(vocabulary), SpacedPieces()
    buffer = np.frombuffer(b"".join(vocabulary.written), dtype=np.uint8)
    widths = np.array([len(w) for w in vocabulary.written], dtype=np.int64)
    starts = widths.cumsum() - widths
    flat, lengths = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)

    def round_trip(texts: list[str]) -> list[pa.Array]:
        nonlocal flat, lengths
        kept = units.forget_rare()
        if len(kept) < len(lengths):
            flat = flat[ragged((lengths.cumsum() - lengths)[kept], lengths[kept])]
            lengths = lengths[kept]
            encoder.known.clear()
        numbers, ends = units.of_texts(vocabulary.processor.normalize(texts))
        fresh, units.fresh = units.fresh, []
        found = [encoder.encode(unit) for unit in fresh]
        flat = np.concatenate([flat, np.array([i for ids in found for i in ids], dtype=np.int32)])
        lengths = np.concatenate([lengths, np.array([len(ids) for ids in found], dtype=np.int64)])
        used = lengths[numbers]
        ids = flat[ragged((lengths.cumsum() - lengths)[numbers], used)]
        at = np.append(0, used.cumsum())[ends]
        data = buffer[ragged(starts[ids], widths[ids])].tobytes()
        decoded = decoded_texts(vocabulary, data, np.append(0, widths[ids].cumsum())[at].tolist())
        return [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())), pa.array(decoded, pa.string())]

    return round_trip


def encode_pieces(docs: DataFrame, ids: list[str], model: bytes) -> DataFrame:
    """``ids``, ``pieces`` (their ids) and ``decoded`` (their text) of every document under a SentencePiece model of merge type.

    Both equal what the sentencepiece library gives without begin and end. NULL and empty texts have no pieces.
    """
    return map_texts(docs, ids, "pieces array<int>, decoded string", model, piece_codec)


def piece_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with the SentencePiece model: number of ids and checksums."""
    encoded = encode_pieces(read_table(spark, folder, "documents"), ["doc_id"], model_file(PIECE_MODEL))
    return encoded.select(
        "doc_id", F.size("pieces").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("pieces").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
