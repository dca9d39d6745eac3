from __future__ import annotations

import re

from pyspark.sql import functions as F

from cargolake.llm.components import connected_components
from cargolake.llm.exact_duplicates import drop_exact_duplicates, exact_groups, named_texts
from cargolake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from cargolake.llm.repeated_passages import LENGTH, remove_repeated


def test_exact_groups_keep_the_greatest_id(docs, texts, nothing):
    found = {r.doc_id: (r.keep.doc_id, r.group_size, r.kept) for r in exact_groups(docs, ["doc_id"]).collect()}
    same = {n: [m for m, other in enumerate(texts) if (other or "") == (text or "")] for n, text in enumerate(texts)}
    assert found == {n: (max(g), len(g), n == max(g)) for n, g in same.items()}
    assert exact_groups(nothing, ["doc_id"]).count() == 0


def test_names_tell_texts_apart_when_all_block_hashes_collide(docs, texts):
    named = named_texts(docs, ["doc_id"], block_bytes=16, block_hash=lambda block: F.octet_length(block).cast("long")).collect()
    assert len({(r.level, r.name) for r in named}) == len({t or "" for t in texts})


def test_one_of_each_text_stays_with_all_columns(docs, texts):
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for t in texts})


def _shingles(text: str | None) -> frozenset:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, texts, nothing):
    sets, leader = [_shingles(t) for t in texts], list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((leader[a], leader[b]))
                leader = [low if k == high else k for k in leader]
    found = {r.doc_id: (r.n_shingles, r.component) for r in near_duplicate_groups(docs).collect()}
    assert found == {n: (len(sets[n]), leader[n]) for n in range(len(texts))}
    assert drop_near_duplicates(docs).count() == len(set(leader))
    assert near_duplicate_groups(nothing).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (90, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(41)}, 90: 90, 100: 90}


def test_repeated_bytes_equal_a_search_for_every_string(docs, texts, nothing):
    seen, expected = set(), {}
    for n, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - LENGTH + 1):
            if data[k : k + LENGTH] in seen:
                gone[k : k + LENGTH] = b"\1" * LENGTH
            seen.add(data[k : k + LENGTH])
        expected[n] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone) if not g))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated(docs).collect()}
    assert found == expected
    assert remove_repeated(nothing).count() == 0
