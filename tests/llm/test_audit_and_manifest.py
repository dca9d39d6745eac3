"""The filter audit against its SQL, and the Merkle manifest against a tree built one node at a time."""

from __future__ import annotations

import hashlib
import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import cargolake.llm.merkle_manifest as merkle
from cargolake.llm.filter_audit import filter_interactions, mask_counts, removal_intervals

AUDIT_SQL = Path(merkle.__file__).with_name("filter_audit.sql").read_text()
AUDIT = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


@pytest.fixture(scope="module")
def audited(spark, texts, tmp_path_factory):
    """Made-up documents and labels: all texts in two languages and none, with copies across them and loud or marked texts."""
    loud = ["ALL WORDS LOUD " * 40, "a|b " * 200, " ".join(f"w{n}" for n in range(150)), " ".join(f"W{n}" for n in range(150)) + " #"]
    rows = [(n * 7 % 1009, t, ["en", "de", None, ""][n % 4], n) for n, t in enumerate([*texts, *loud, *loud])]
    folder = tmp_path_factory.mktemp("run")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, mask long").write.parquet(f"{folder}/documents")
    labels = [(r[0], r[3] % 3 % 2, None if r[3] % 5 == 4 else r[3] % 5 % 2) for r in rows if r[3] % 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels")
    return folder


def test_filter_audit_equals_applying_every_order_to_every_document(spark, audited):
    db = duckdb.connect()
    for name in ("documents", "labels"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{audited}/{name}/*.parquet')")
    expected = db.execute(f"SELECT {', '.join(AUDIT)} FROM ({AUDIT_SQL}) ORDER BY ALL").fetchall()
    counts = mask_counts(*(spark.read.parquet(f"{audited}/{name}") for name in ("documents", "labels")))
    found = sorted(map(tuple, filter_interactions(counts).select(*AUDIT).collect()))
    assert len(found) == 3 * 120 * 5
    assert found == expected


def test_a_repeated_row_is_no_copy_of_itself_and_no_documents_give_no_rows(spark, docs, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = spark.createDataFrame([(1, "x", "en"), (1, "x", "en"), (2, "x", "en"), (None, "x", None)], "doc_id long, text string, lang string")
    copies = mask_counts(rows, labels).where("mask >= 16").select("part", "documents").collect()
    assert sorted(map(tuple, copies)) == [("", 1), ("en", 1)]
    assert filter_interactions(mask_counts(nothing.withColumn("lang", F.lit("en")), labels)).collect() == []


def test_every_failing_document_is_removed_exactly_once_by_each_order():
    for mask in range(1, 32):
        covered = sorted((start, stop) for m, _, start, stop in removal_intervals() if m == mask)
        assert [a for a, _ in covered] == [0, *[b for _, b in covered[:-1]]] and covered[-1][1] == 120


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root of a list of hashes, and for each of them the siblings that its proof names, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, proof in enumerate(proofs):
            first = at[leaf] // 8 * 8
            run = nodes[first:first + 8]
            proof.append(("".join(run[:at[leaf] - first]), "".join(run[at[leaf] - first + 1:])))
            at[leaf] //= 8
        nodes = [_hash(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 4])
def test_merkle_proofs_equal_a_tree_built_node_by_node(spark, levels):
    """Small blocks make the blocks' roots a tree of their own; the languages hold one row, a full run, and many."""
    sizes = {None: 3, "": 1, "de": 8, "en": 75, "fr": 9, "zz": 65, **{f"x{n}": 1 for n in range(5)}}
    rows = [(k * 13 % 101 - 5, lang, _hash(str(lang), str(k))) for lang, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(3)
    found = {(r.lang, r.doc_id): r for r in merkle.merkle_proofs(df, "lang", "doc_id", "leaf", ["doc_id", "lang"], levels).withColumn(
        "again", merkle.folded(F.col("leaf"), F.col("proof"))).collect()}
    assert len(found) == len(rows)
    groups = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = {lang: sorted((r for r in rows if r[1] == lang)) if lang is not None else sorted((r for r in rows if r[1] is None), key=lambda r: r[0]) for lang in groups}
    trees = {lang: _tree([r[2] for r in members[lang]]) for lang in groups}
    root, above = _tree([trees[lang][0] for lang in groups])
    for lang, upper in zip(groups, above):
        for row, proof in zip(members[lang], trees[lang][1]):
            got = found[lang, row[0]]
            assert (got.leaf, got.subroot, got.root, got.again) == (row[2], trees[lang][0], root, root)
            assert [tuple(step) for step in got.proof] == proof + upper


def test_manifest_finds_changed_documents(spark, audited, tmp_path):
    docs = spark.read.parquet(f"{audited}/documents").selectExpr("doc_id", "text", "lang", "'web' source", "length(text) n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in merkle.merkle_manifest_job(spark, str(tmp_path)).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    for r in docs.collect():
        assert found[r.doc_id].leaf == _hash(*map(field, (r.doc_id, r.source, r.lang, r.n_chars, r.text)))
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in r.text or "")
        assert found[r.doc_id].verified == (not changed)
    assert len({r.root for r in found.values()}) == 1
    assert merkle.merkle_proofs(docs.where("false").withColumn("leaf", F.lit("")), "lang", "doc_id", "leaf", ["doc_id"]).collect() == []
