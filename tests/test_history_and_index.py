"""Row versions, the word index, stored ranges, lasting tables and file loads, on rows made up for the tests."""

import random
from collections import Counter

import regex
from pyspark.sql import functions as F

from cargolake.plans import details, word_index
from cargolake.plans.history import row_versions, values_at
from cargolake.sources import layout


def test_values_at_a_time_equal_a_replay_of_the_changes(spark):
    rng, at = random.Random(8), lambda n: f"2026-01-01 00:{n // 60:02}:{n % 60:02}"
    log = [(rng.randint(1, 5), rng.choice(["insert", "update", "delete"]), n, f"v{n}") for n in range(0, 200, 2)]
    rows = [("tbl_pkg", key, f"{n:04}", op, at(n), {"id": str(key), "remark": v}) for key, op, n, v in log]
    changes = spark.createDataFrame([*rows, *rng.sample(rows, 9)],
                                    "table_name string, id long, seq string, op string, op_ts string, image map<string,string>")
    versions = row_versions(changes)
    facts = [(n, rng.randint(1, 6), at(rng.randint(0, 210))) for n in range(80)]
    df = spark.createDataFrame(facts, "fact int, pkg long, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))

    def then(key, moment):
        seen = [(op, v) for k, op, n, v in log if k == key and at(n) <= moment]
        return seen[-1][1] if seen and seen[-1][0] != "delete" else None

    found = {r.fact: r.remark for r in values_at(df, versions, "pkg", "t", ["remark"]).collect()}
    assert found == {n: then(key, moment) for n, key, moment in facts}
    last = {k: op for k, op, _, _ in log}
    assert versions.where("is_current").count() == sum(op != "delete" for op in last.values())


def test_search_finds_documents_by_all_their_words_and_forgets_deleted_ones(spark, scratch_dir):
    texts = {1: "Größe: ÅRHUS, 12a", 2: "århus-Århus größe", 3: None, 4: " . ", 5: "12a"}
    rows = spark.createDataFrame([(k, v, "12A") for k, v in texts.items()], "id long, name string, remark string")
    word_index.write_index(rows, ["name", "remark"], f"{scratch_dir}/index")
    expected = Counter((f, w.lower(), k) for k, v in texts.items() for f, t in (("name", v), ("remark", "12A"))
                       for w in regex.findall(r"[\p{L}\p{M}\p{N}]+", t or ""))
    stored = spark.read.schema(word_index.ENTRY).parquet(f"{scratch_dir}/index")
    assert {(r.field, r.word, r.id): r.occurrences for r in stored.collect()} == expected
    search = lambda *a: [tuple(r) for r in word_index.find(spark, f"{scratch_dir}/index", *a).collect()]
    assert search("Århus, GRÖSSE größe") == []
    assert search("Århus größe") == [(2, 3), (1, 2)]
    assert search("12a", ["name"]) == [(1, 1), (5, 1)]
    assert search("...") == []
    word_index.write_index(rows.where("id <> 2"), ["name", "remark"], f"{scratch_dir}/index")
    assert search("århus") == [(1, 1)]


def test_stored_ranges_hold_their_own_rows_and_are_pruned(spark, scratch_dir):
    rows = spark.createDataFrame([(n, None if n % 7 == 0 else n * 13 % 900) for n in range(200)], "id long, distance long")
    table = layout.write_ranges(rows, f"{scratch_dir}/a", "distance", [100, 500], "id", 5)
    edges = [(None, 100), (100, 500), (500, None)]
    for r in table.collect():
        own = [e for e in edges if r.distance is not None and (e[0] is None or r.distance >= e[0]) and (e[1] is None or r.distance < e[1])]
        assert (r.range_from, r.range_to) == (own[0] if own else (None, None))
    near = layout.read_range(table, "distance", 120, 400)
    assert sorted(r.id for r in near.collect()) == sorted(r.id for r in rows.where("distance >= 120 and distance < 400").collect())
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "range_from" in plan.split("PartitionFilters: [")[1].split("]")[0]
    other = layout.write_ranges(rows, f"{scratch_dir}/b", "distance", [7], "id", 5)
    assert sorted(other.select("id", "distance", "bucket").collect()) == sorted(table.select("id", "distance", "bucket").collect())


def test_a_second_run_in_the_same_warehouse_replaces_the_rows(spark, scratch_dir, monkeypatch):
    columns = details.CUSTOMER_COLUMNS
    for ids in ([1, 2], [2, 3]):
        rows = spark.createDataFrame([(n, *[None] * (len(columns) - 1)) for n in ids], ", ".join(f"{c} long" for c in columns))
        monkeypatch.setattr(details, "mirror_for", lambda *_: None)
        monkeypatch.setattr(details, "customer_detail", lambda _, rows=rows: rows)
        details.customer_detail_job(spark, "", scratch_dir)
    assert sorted(r.id for r in spark.read.parquet(f"{scratch_dir}/customer_detail").collect()) == [2, 3]
