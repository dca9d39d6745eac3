"""Token counts by rank-synchronous array merging.

The distinct pre-tokens of many documents lie in one ragged numpy array of symbols. In every round, each sequence
merges all occurrences of its own lowest-ranked pair, all sequences at once. The symbols that survive are counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import read_table
from cargolake.llm.word_bpe import WORD_VOCABULARY, Numbering, WordVocabulary, map_texts, vocabulary_file

TOKEN_LIMIT = 2048


class MergeTable:
    """Ranks and results of merges, looked up for arrays of pairs."""

    def __init__(self, vocabulary: WordVocabulary):
        self.ids, self.suffix = vocabulary.ids, vocabulary.suffix
        self.width = max(self.ids.values()) + 1
        left, right = (np.array([self.ids[m[k]] for m in vocabulary.merges], dtype=np.int64) for k in (0, 1))
        result = np.array([self.ids[a + b] for a, b in vocabulary.merges], dtype=np.int64)
        order = np.argsort(left * self.width + right, kind="stable")
        self.keys, self.rank, self.result = (left * self.width + right)[order], order, np.empty(len(order), dtype=np.int64)
        self.result[:] = result  # by rank
        self.none = len(order)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``none`` where no merge joins it."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], self.none)

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """First symbols of the words, each word's last letter with the end-of-word suffix, and the words' lengths."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        plain, final = np.zeros((2, 512), dtype=np.int64)
        for code in range(512):
            plain[code], final[code] = self.ids.get(chr(code), 0), self.ids.get(chr(code) + self.suffix, 0)
        symbols = plain[letters]
        ends = lengths.cumsum() - 1
        symbols[ends] = final[letters[ends]]
        return symbols, lengths


def count_symbols(table: MergeTable, words: list[str]) -> np.ndarray:
    """Number of tokens of each non-empty word after all merges."""
    counts = np.zeros(len(words), dtype=np.int64)
    if not words:
        return counts
    symbols, lengths = table.symbols(words)
    owner = np.repeat(np.arange(len(words)), lengths)
    while len(symbols):
        inside = np.append(owner[1:] == owner[:-1], False)
        ranks = np.full(len(symbols), table.none, dtype=np.int64)
        pairs = np.flatnonzero(inside)
        ranks[pairs] = table.ranks(symbols[pairs], symbols[pairs + 1])
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(starts, len(symbols)))
        lowest = np.minimum.reduceat(ranks, starts)
        open_ = lowest < table.none
        counts[owner[starts[~open_]]] = sizes[~open_]
        merge = (ranks == np.repeat(lowest, sizes)) & np.repeat(open_, sizes)
        # In a run of overlapping pairs (a a a) every second one merges, from the left.
        at = np.flatnonzero(merge)
        if len(at) == 0:
            break
        run_start = np.append(True, np.diff(at) > 1)
        first = at[run_start][run_start.cumsum() - 1]
        at = at[(at - first) % 2 == 0]
        symbols[at] = table.result[ranks[at]]
        keep = np.repeat(open_, sizes)
        keep[at + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return counts


def text_counter(content: str):
    """A function from texts to their token counts that remembers the units it has counted."""
    vocabulary = WordVocabulary(content)
    table = MergeTable(vocabulary)
    units, known = Numbering(), np.zeros(0, dtype=np.int64)

    def learn() -> None:
        nonlocal known
        fresh, words, owner = units.fresh, [], []
        units.fresh = []
        counts = np.zeros(len(fresh), dtype=np.int64)
        for i, unit in enumerate(fresh):
            for word in vocabulary.words(unit):
                if isinstance(word, int):
                    counts[i] += 1
                else:
                    words.append(word)
                    owner.append(i)
        counts += np.bincount(np.array(owner, dtype=np.int64), count_symbols(table, words), len(fresh)).astype(np.int64)
        known = np.append(known, counts)

    def count(texts: list[str]) -> list[pa.Array]:
        nonlocal known
        known = known[units.forget_rare()]
        numbers, ends = units.of_texts(texts)
        learn()
        total = np.append(0, np.cumsum(known[numbers]))
        return [pa.array(total[ends[1:]] - total[ends[:-1]], pa.int64())]

    return count


def count_tokens(docs: DataFrame, ids: list[str], vocabulary: str) -> DataFrame:
    """``ids`` and ``n_tokens`` of every document under a word vocabulary (the content of its tokenizer file).

    The counts equal those of the tokenizers library without added special tokens. NULL and empty texts have 0.
    """
    return map_texts(docs, ids, "n_tokens bigint", vocabulary, text_counter)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and whether it exceeds the context length."""
    docs = read_table(spark, folder, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_tokens(docs, ["doc_id", "n_bytes"], vocabulary_file(WORD_VOCABULARY)).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
