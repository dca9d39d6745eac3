"""Toxic documents, found in spite of disguised spelling.

Disguised words (digits and signs for letters, spaced letters, repeated letters) are read as a noisy channel: every
character is a set of letters that it may stand for, and a Viterbi search finds the reading that a character model of
the whole corpus holds most likely. The score rests on the words of the restored text: word beginnings that labelled
documents show to be toxic.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import read_table, stored
from cargolake.llm.word_bpe import forget_state, text_slices, worker_state

TRAIN_DOCUMENTS = 30_000
TOXIC_FROM = 0.7
LEAST_DOCUMENTS = 5
LEAST_PRECISION = 0.9
KNOWN_TOKENS = 500_000
KNOWN_SPELLINGS = 100_000

# Letters that a sign may stand for.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
SEPARATORS = " ._-"

# Costs of the channel in natural logarithms: a letter written as a sign, a letter left out of a run, a separator
# between letters of one word, and a sign or separator that stands for itself.
SIGN, RUN, GAP, ITSELF = 1.0, 0.5, 0.3, 3.0

# Signs around a word: those that never stand for a letter of it, and all.
_EDGE = ".,;:?\"'()[]{}<>«»¿¡…"
_SIGNS = _EDGE + "!@$|+€*"
_spaced = re.compile(r"(?<!\S)\S(?:[ ._-]\S){3,}(?!\S)")
_disguised = re.compile(r"[^\W\d_][\d@$!|+€*._-]+[^\W\d_]|^[\d@$!|+€*]+[^\W\d_]|[^\W\d_][\d@$!|+€*]+$|([^\W\d_])\1")
_doubled = re.compile(r"(\S)[ ._-]?\1")
_run = re.compile(r"([^\W\d_])\1+")
_long_run = re.compile(r"(.)\1{3,}")


class CharacterModel:
    """Cost of a character after the three before it, from counts of all rows of four characters (``gram, n``).

    Words begin and end with a space. Rows never seen are judged by their last three characters, and so on.
    """

    def __init__(self, grams: Iterable[tuple[str, int]]):
        counts: dict[str, int] = defaultdict(int)
        totals: dict[str, int] = defaultdict(int)
        for gram, n in grams:
            for k in range(4):
                counts[gram[k:]] += n
                totals[gram[k:-1]] += n
        self.counts, self.totals = dict(counts), dict(totals)
        self.rest = 1 / (1 + sum(len(gram) == 1 for gram in counts))
        self.known: dict[str, float] = {}
        # Restored words, kept as long as a worker holds the model, so that no task works out a spelling again.
        self.restored: dict[str, tuple[str, ...]] = {}

    def __call__(self, gram: str) -> float:
        cost = self.known.get(gram)
        if cost is None:
            if len(self.known) > KNOWN_TOKENS:
                self.known.clear()
            cost = self.known[gram] = -math.log(self._share(gram))
        return cost

    def _share(self, gram: str) -> float:
        if not gram:
            return self.rest
        return (self.counts.get(gram, 0) + 4 * self._share(gram[1:])) / (self.totals.get(gram[:-1], 0) + 4)


def _grams(chars: np.ndarray) -> Iterator[tuple[str, int]]:
    """Every row of four characters (given as code points) with its count."""
    alphabet = np.flatnonzero(np.bincount(chars))
    if len(alphabet) > 2**15:
        # Four places in the alphabet would not fit into one number.
        half = len(chars) // 2
        yield from _grams(chars[:half + 3])
        yield from _grams(chars[half:])
        return
    places = np.zeros(alphabet[-1] + 1, dtype=np.int64)
    places[alphabet] = np.arange(len(alphabet))
    c = places[chars]
    rows, counts = np.unique((c[:-3] << 45) | (c[1:-2] << 30) | (c[2:-1] << 15) | c[3:], return_counts=True)
    letters = alphabet[(rows[:, None] >> np.array([45, 30, 15, 0])) & (2**15 - 1)].astype("<u4")
    yield from zip(np.ascontiguousarray(letters).view("<U4")[:, 0].tolist(), counts.tolist())


def character_model(docs: DataFrame) -> CharacterModel:
    """The character model of all texts in lower case, whatever alphabets they use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_state()
        found: dict[str, int] = defaultdict(int)
        rows = lambda: pa.RecordBatch.from_pydict({"gram": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})
        for _, texts in text_slices(batches, 1_000_000):
            text = " ".join(" ".join(texts).lower().replace("\0", " ").split())
            if len(text) > 1:
                for gram, n in _grams(np.frombuffer(f" {text} ".encode("utf-32-le"), dtype="<u4")):
                    found[gram] += n
            if len(found) > KNOWN_TOKENS:
                yield rows()
                found.clear()
        yield rows()

    rows = docs.select("text").mapInArrow(run, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    return CharacterModel(zip(rows["gram"], rows["n"].tolist()))


def restore(unit: str, costs: CharacterModel, run: float = RUN, gap: float = GAP, space: float = ITSELF) -> str:
    """The most likely reading of a disguised word or of a row of spaced letters, in lower case.

    ``run``, ``gap`` and ``space`` are the costs of a letter left out of a run, and of a separator within a word and
    between two words. Of a run longer than three, three are read.
    """
    # For each last three letters, the best path: its last letter and the path before it, so that each step costs the
    # same however long the unit is.
    paths: dict = {"   ": (0.0, None)}
    known = costs.known
    previous, length = "", 0
    for char in unit:
        if char not in SEPARATORS:
            previous, length = char, length + 1 if char == previous else 1
            if length > 3:
                continue
            if length == 1 and len(paths) == 1 and char.isalpha():
                # With one path and one reading there is no choice to weigh.
                (before, (cost, path)), = paths.items()
                paths = {before[1:] + char: (cost, (path, char))}
                continue
        options = [(char, 0.0 if char.isalpha() else ITSELF)]
        options += [(letter, SIGN) for letter in READINGS.get(char, "")]
        if char in SEPARATORS:
            options = [("", gap), (" ", space)]
        elif length > 1 and run < np.inf:
            options.append(("", run))
        following: dict = {}
        for before, (cost, path) in paths.items():
            for letter, own in options:
                total, state = cost + own, before
                if letter:
                    gram = before + letter
                    total += known.get(gram) or costs(gram)
                    state = gram[1:]
                best = following.get(state)
                if best is None or total < best[0]:
                    following[state] = total, (path, letter) if letter else path
        paths = following
    if len(paths) > 1:
        end = lambda state: paths[state][0] + costs(state + " ")
        path = paths[min(paths, key=lambda state: (end(state), state))][1]
    else:
        (_, path), = paths.values()
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


class Reader:
    """Finds the distinct words of texts, disguised ones restored, and remembers the tokens that it has read."""

    def __init__(self, costs: CharacterModel):
        self.costs = costs
        self.known: dict[str, tuple[str, ...]] = {}

    def __call__(self, text: str) -> set[str]:
        if len(self.known) > KNOWN_TOKENS:
            self.known.clear()
        words: set[str] = set()
        for token in self.tokens(text):
            read = self.known.get(token)
            if read is None:
                read = self.known[token] = self.read(token)
            words.update(read)
        return words

    @staticmethod
    def tokens(text: str) -> set[str]:
        """The distinct tokens of a text in lower case, and its rows of spaced letters."""
        text = text.lower()
        tokens = set(text.split())
        tokens.update(m[0] for m in _spaced.finditer(text))
        return tokens

    def read(self, token: str) -> tuple[str, ...]:
        """The words that a token may stand for."""
        word = token.strip(_EDGE)
        if word.isalpha():
            return tuple({w for w in (word, *self._words(word)) if len(w) > 2})
        # A sign at the edge is a letter of the word ("!diot") or stands beside it ("idiot!").
        forms = {word, word.lstrip(_SIGNS), word.rstrip(_SIGNS), word.strip(_SIGNS)}
        return tuple({w for form in forms for w in (form.strip(_SIGNS), *self._words(form)) if len(w) > 2})

    def _words(self, form: str) -> tuple[str, ...]:
        known = self.costs.restored
        words = known.get(form)
        if words is None:
            words = tuple(self._restored(form))
            if words:
                if len(known) > KNOWN_SPELLINGS:
                    known.clear()
                known[form] = words
        return words

    def _restored(self, word: str) -> Iterator[str]:
        if word.isalpha():
            runs = len(_run.findall(word))
            if runs == 1:
                # With one run of letters there is nothing to search for: both shorter spellings are read.
                yield from (_run.sub(r"\1", word), _run.sub(r"\1\1", word))
            elif runs:
                yield from (restore(word, self.costs), _long_run.sub(r"\1\1\1", word))
        elif " " in word or _disguised.search(word):
            # A doubled letter may be part of the word, and a row of letters may be one word or a sentence.
            for run in (RUN, np.inf) if _doubled.search(word) else (RUN,):
                for gap, space in ((GAP, ITSELF), (0.0, 0.0)) if " " in word else ((GAP, ITSELF),):
                    yield from (w.strip(_SIGNS) for w in restore(word, self.costs, run, gap, space).split())


def beginnings(word: str) -> list[str]:
    """A word's first three to eight letters, and the whole word with a mark at its end."""
    return [*(word[:k] for k in range(3, min(len(word), 8) + 1)), word + " "]


class Judge:
    """Finds the toxic word beginnings of texts, and remembers which tokens hold none."""

    def __init__(self, costs: CharacterModel, toxic: frozenset[str]):
        self.reader, self.toxic = Reader(costs), toxic
        self.clean: set[str] = set()

    def __call__(self, text: str) -> set[str]:
        if len(self.clean) > KNOWN_TOKENS:
            self.clean.clear()
        hits: set[str] = set()
        for token in self.reader.tokens(text) - self.clean:
            own = {piece for word in self.reader.read(token) for piece in beginnings(word)} & self.toxic
            if own:
                hits |= own
            else:
                self.clean.add(token)
        return hits


def toxic_beginnings(docs: DataFrame, labels: DataFrame, shared: Broadcast) -> tuple[dict[str, float], float]:
    """Word beginnings with the share of toxic documents among those that have them, and the share without any.

    ``shared`` holds the character model. Learns from about ``TRAIN_DOCUMENTS`` labelled documents at most, chosen by a hash of their id. Each beginning in turn
    is the one that explains most toxic documents not yet explained, so chance words of toxic documents are left out.
    """
    labelled = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, TRAIN_DOCUMENTS / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_state()
        read = Reader(shared.value)
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array([list(read(t)) for t in texts], pa.list_(pa.string()))], names=["doc_id", "toxic", "words"])

    words = stored(
        docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
        .mapInArrow(run, "doc_id bigint, toxic int, words array<string>"), "labelled-words")
    parts = F.udf(beginnings, "array<string>", useArrow=True)
    toxic, clean = F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    counted = words.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(toxic, clean).where("toxic > 0 or clean > 0")
    pieces = (
        counted.select("toxic", "clean", F.explode(parts("word")).alias("piece")).groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_PRECISION * (F.col("toxic") + F.col("clean")))))
    pieces = stored(pieces, "toxic-pieces")
    having = (
        words.where("toxic = 1").select("doc_id", F.explode("words").alias("word")).select("doc_id", F.explode(parts("word")).alias("piece"))
        .join(pieces, "piece").distinct().select("piece", "doc_id").toPandas())
    counts = {r["piece"]: (r["toxic"], r["clean"]) for r in pieces.toLocalIterator()}
    totals = words.agg(toxic, clean).first()

    documents: dict[str, set] = defaultdict(set)
    for piece, doc in zip(having["piece"], having["doc_id"]):
        documents[piece].add(doc)
    found: dict[str, float] = {}
    explained: set = set()
    while documents:
        best = max(documents, key=lambda p: (len(documents[p]), len(p.strip()), -len(p), p))
        new = documents.pop(best)
        if len(new) < LEAST_DOCUMENTS:
            break
        found[best] = (counts[best][0] + 0.5) / (sum(counts[best]) + 1)
        explained |= new
        documents = {p: left for p, d in documents.items() if len(left := d - new) >= LEAST_DOCUMENTS}
    rest = (totals["toxic"] or 0) - len(explained)
    return found, min(0.5, (rest + 0.5) / ((totals["clean"] or 0) + rest + 1))


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Column:
    """A score from 0 to 1 for the column ``text``, learned from ``labels`` (``doc_id, toxic``) of rows of ``docs``.

    NULL and empty texts, and texts without any toxic word, get the share of toxic documents among such texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(character_model(docs))
    found, least = toxic_beginnings(docs, labels, shared)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # No task reads a token again that another task of this worker has read.
        find = worker_state(Judge, shared.value, frozenset(found))
        for texts in batches:
            yield pd.Series([1 - (1 - least) * math.prod(1 - found[p] for p in sorted(find(t or ""))) for t in texts], dtype=float)

    return F.pandas_udf(score, "double")(F.col("text"))


def _training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~_held_out(F.col("doc_id")))


def _held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart to test the score: a third of all by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score ``TOXIC_FROM`` or more."""
    return docs.where(toxicity_score(docs, _training_labels(labels)) < TOXIC_FROM)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", toxicity_score(docs, _training_labels(read_table(spark, folder, "labels"))).alias("score"))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
