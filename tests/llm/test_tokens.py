from __future__ import annotations

import os
import weakref

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cargolake.llm.bpe_codec import encode_documents
from cargolake.llm.packed_tokens import (
    BYTE_VOCABULARY,
    END_ID,
    UnitEncoder,
    pack_ids,
    packed_digests,
    read_packed,
    text_encoder,
    unpack_ids,
    write_packed,
)
from cargolake.llm.token_counts import count_tokens
from cargolake.llm.word_bpe import WORD_VOCABULARY, forget_state, vocabulary_file, worker_state


def _library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_counts_and_round_trip_equal_the_library(docs, texts, nothing):
    library, vocabulary = _library(WORD_VOCABULARY), vocabulary_file(WORD_VOCABULARY)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, ["doc_id"], vocabulary).collect()} == dict(enumerate(map(len, ids)))
    coded = {r.doc_id: (r.tokens, r.decoded) for r in encode_documents(docs, ["doc_id"], vocabulary).collect()}
    assert coded == {n: (i, library.decode(i, skip_special_tokens=False)) for n, i in enumerate(ids)}
    assert encode_documents(nothing, ["doc_id"], vocabulary).count() == 0


def test_packed_ids_come_back_in_order(docs, texts, nothing):
    library, vocabulary = _library(BYTE_VOCABULARY), vocabulary_file(BYTE_VOCABULARY)
    expected = [library.encode(t or "", add_special_tokens=False).ids + [END_ID] for t in texts]
    blocks = write_packed(docs, vocabulary)
    assert {r.doc_id: r.ids for r in read_packed(blocks).collect()} == dict(enumerate(expected))
    starts = np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert {r.doc_id: r.start for r in packed_digests(blocks).collect()} == dict(enumerate(starts))
    assert packed_digests(write_packed(nothing, vocabulary)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 20])
def test_any_range_of_packed_ids_unpacks(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003)
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-len(ids) // 8) * bits
    assert (unpack_ids(packed, bits, 77, 500) == ids[77:500]).all()


def test_a_known_word_is_not_encoded_again_beside_a_punctuation_mark(monkeypatch):
    library, encoded = _library(BYTE_VOCABULARY), []
    unit_ids = UnitEncoder.__call__
    monkeypatch.setattr(UnitEncoder, "__call__", lambda self, units: encoded.append(units.to_pylist()) or unit_ids(self, units))
    encode = text_encoder(vocabulary_file(BYTE_VOCABULARY))
    encode(pa.array(["a river, a boat"]))
    ids, ends = encode(pa.array(["a boat, a river."]))
    assert encoded == [["a", " river", ",", " a", " boat"], ["."]]
    assert ids.tolist() == [*library.encode("a boat, a river.", add_special_tokens=False).ids, END_ID] and ends.tolist() == [0, len(ids)]


def test_units_encoded_together_equal_the_library_on_any_white_space():
    # Texts made up of characters that are hard to cut at.
    library, random = _library(BYTE_VOCABULARY), np.random.default_rng(5)
    parts = [" ", "  ", "\n", "\0", "\x1c", "\x85", "\xa0", "\u2003", "a", "The", "é", "漢", "😀", "'s", "12", ".", "<|endoftext|>", "<|endof", "text|>"]
    encode = text_encoder(vocabulary_file(BYTE_VOCABULARY))
    for _ in range(5):
        texts = ["", None, *("".join(random.choice(parts, 20)) for _ in range(300))]
        ids, ends = encode(pa.array(texts))
        expected = [[*library.encode(t or "", add_special_tokens=False).ids, END_ID] for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == expected


def test_a_worker_lets_go_of_earlier_state_before_it_makes_new():
    class State:
        def __init__(self, name):
            self.alone = not alive
            alive.add(self)

    alive = weakref.WeakSet()
    assert worker_state(State, "first") is worker_state(State, "first")
    assert worker_state(State, "second").alone and len(alive) == 1
    forget_state()
    assert not alive
