from __future__ import annotations

from collections import defaultdict

from cargolake.llm.sharding import pack_items, shard_documents
from cargolake.llm.source_mixing import MAX_REPEATS, mix_sources, mixed_documents


def test_sources_come_near_their_targets(docs, nothing):
    rows = mix_sources(docs, ["doc_id"]).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert len(r.positions) <= MAX_REPEATS and all(0 <= p <= 1 for p in r.positions)
        key = source[r.doc_id]
        taken[key] += r.size * len(r.positions)
        size[key] += r.size
        target[key] = r.target
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 * sum(size.values())
    assert all(abs(taken[s] - target[s]) <= max(r.size for r in rows) / 2 for s in target)
    assert sorted(rows) == sorted(mix_sources(docs, ["doc_id"]).collect())
    assert mixed_documents(docs).columns == [*docs.columns, "training_position"]
    assert mix_sources(nothing, ["doc_id"]).count() == 0


def test_a_repeated_id_changes_one_row_only(spark):
    """Made-up rows that share ids, so that one more copy of a document must not become one of each of its rows."""
    rows = [(n % 4, "x" * 3 + " y" * (n * 5 % 17), "ab"[n % 2]) for n in range(40)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"]).collect()
    for target in {r.target for r in found}:
        taken = [r.size * len(r.positions) for r in found if r.target == target]
        assert abs(sum(taken) - target) <= 9
    assert all(len(r.positions) <= MAX_REPEATS for r in found)


def test_shards_have_near_equal_bytes_and_gapless_slots(docs, texts, nothing):
    rows, size, slots = shard_documents(docs, ["doc_id"], shards=4).collect(), defaultdict(int), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) <= sum(size.values()) / 4 + max(r.size for r in rows)
    assert shard_documents(nothing, ["doc_id"]).count() == 0


def test_many_small_items_even_out_and_large_ones_are_packed_alone(spark):
    """Made-up items: far more small ones than there are parcels, and a few that hold much."""
    sizes = [(f"i{n}", 20_000 if n < 9 else n % 50 + 1, n % 7 + 1, 1) for n in range(30_000)]
    items = spark.createDataFrame(sizes, "item string, bytes long, tokens long, rows long")
    placed = {r.name: r.shard for r in pack_items(items, 4).collect()}
    assert {f"i{n}" for n in range(9)} == {name for name in placed if name.startswith("i")}
    assert len(placed) <= 8192 + 9 and set(placed.values()) == {0, 1, 2, 3}
