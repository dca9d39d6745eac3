import random

from pyspark.sql import functions as F

from cargolake.operators import merge
from cargolake.operators.state import current_state, latest_changes

SCHEMA = "id bigint, v string, op string, seq string"


def _log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _brute_force(changes):
    """Last change per id by position; deleted ids absent."""
    best = {}
    for id_, v, op, seq in changes:
        if id_ is None or seq is None:
            continue
        if id_ not in best or seq > best[id_][2]:
            best[id_] = (v, op, seq)
    return {k: (v, seq) for k, (v, op, seq) in best.items() if op != "delete"}


def test_insert_delete_insert_shuffled_keeps_the_second_insert(spark):
    log = [(1, "a", "insert", "01"), (1, None, "delete", "02"), (1, "b", "insert", "03")]
    random.Random(3).shuffle(log)
    rows = current_state(_log(spark, log), ["id"]).collect()
    assert [(r.id, r.v) for r in rows] == [(1, "b")]


def test_an_older_update_after_a_delete_does_not_revive_the_row(spark):
    state = latest_changes(_log(spark, [(1, "a", "insert", "01"), (1, None, "delete", "03")]), ["id"])
    later = _log(spark, [(1, "stale", "update", "02")])
    assert merge.visible(merge.apply_changes(state, later, ["id"])).count() == 0


def test_apply_changes_matches_brute_force_for_any_split_and_replay(spark):
    rng = random.Random(7)
    for trial in range(3):
        log = []
        for seq in range(60):
            op = rng.choice(["insert", "update", "delete", "update"])
            log.append((rng.randint(1, 8), f"v{seq}", op, f"{seq:04d}"))
        log += rng.sample(log, 10)  # re-sent copies
        rng.shuffle(log)
        expected = _brute_force(log)
        cuts = sorted(rng.sample(range(1, len(log)), 3))
        state = latest_changes(_log(spark, []), ["id"])
        for part in [log[a:b] for a, b in zip([0, *cuts], [*cuts, len(log)])]:
            state = merge.apply_changes(state, _log(spark, part), ["id"])
            state = spark.createDataFrame(state.collect(), state.schema)
        state = merge.apply_changes(state, _log(spark, log[: cuts[0]]), ["id"])
        got = {r.id: (r.v, r.seq) for r in state.where(F.col("op") != "delete").collect()}
        assert got == expected, trial


def test_unknown_operation_fails_the_apply(spark):
    state = latest_changes(_log(spark, []), ["id"])
    bad = _log(spark, [(1, "x", "merge", "01")])
    try:
        merge.apply_changes(state, bad, ["id"]).collect()
    except Exception as e:
        assert "unknown change operation" in str(e)
    else:
        raise AssertionError("an unknown operation must fail")


TABLE = "id bigint, a string, b string"


def test_insert_rows_returns_existing_keys_as_rejects(spark):
    target = spark.createDataFrame([(1, "x", "y")], TABLE)
    rows = spark.createDataFrame([(1, "new", "new"), (2, "p", None)], TABLE)
    table, rejects = merge.insert_rows(target, rows, ["id"])
    assert sorted(tuple(r) for r in table.collect()) == [(1, "x", "y"), (2, "p", None)]
    assert [r.id for r in rejects.collect()] == [1]


def test_upsert_replaces_whole_rows_and_nulls_overwrite(spark):
    target = spark.createDataFrame([(1, "x", "y"), (2, "k", "k")], TABLE)
    rows = spark.createDataFrame([(1, None, "z"), (3, "n", "n")], TABLE)
    once = merge.upsert(target, rows, ["id"])
    twice = merge.upsert(once, rows, ["id"])
    expected = [(1, None, "z"), (2, "k", "k"), (3, "n", "n")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_update_rows_overwrites_only_supplied_columns_of_existing_keys(spark):
    target = spark.createDataFrame([(1, "x", "y"), (2, "k", "k")], TABLE)
    patch = spark.createDataFrame([(1, None), (9, "ghost")], "id bigint, a string")
    out = sorted(tuple(r) for r in merge.update_rows(target, patch, ["id"], ["a"]).collect())
    assert out == [(1, None, "y"), (2, "k", "k")]


def test_delete_keys_is_idempotent_and_ignores_absent_and_null_keys(spark):
    target = spark.createDataFrame([(1, "x", "y"), (2, "k", "k")], TABLE)
    keys = spark.createDataFrame([(1,), (5,), (None,)], "id bigint")
    once = merge.delete_keys(target, keys, ["id"])
    assert [r.id for r in merge.delete_keys(once, keys, ["id"]).collect()] == [2]


def test_evolve_and_update_where(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "y", "0"), (3, "z", "1")], "id bigint, a string, flag string")
    evolved = merge.evolve_columns(df, add={"priority": ("int", 0)}, drop=["a"])
    assert evolved.columns == ["id", "flag", "priority"]
    assert {r.priority for r in evolved.collect()} == {0}
    updated = merge.update_where(df, F.col("flag") == "0", {"a": F.lit("hit")})
    assert sorted((r.id, r.a) for r in updated.collect()) == [(1, "x"), (2, "hit"), (3, "z")]


def test_full_write_replaces_stale_partitions_and_dynamic_replace_keeps_others(spark, scratch_dir):
    from cargolake.sources.layout import replace_table, write_keyed_table

    path = f"{scratch_dir}/t"
    first = spark.createDataFrame([(1, "d1"), (2, "d2")], "id bigint, day string")
    write_keyed_table(first, path, partition_by="day")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        again = write_keyed_table(spark.createDataFrame([(3, "d3")], "id bigint, day string"), path, partition_by="day")
        assert sorted(tuple(r) for r in again.collect()) == [(3, "d3")]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    replace_table(spark.createDataFrame([(4, "d4")], "id bigint, day string"), path, partition_by="day", dynamic=True)
    stored = spark.read.schema("id bigint, day string").parquet(path)
    assert sorted(tuple(r) for r in stored.collect()) == [(3, "d3"), (4, "d4")]


def test_partitioned_upsert_moves_rows_and_clears_emptied_partitions(spark, scratch_dir):
    from cargolake.sources.layout import upsert_partitioned, write_keyed_table

    schema_ddl = "id bigint, v string, day string"
    path = f"{scratch_dir}/detail"
    write_keyed_table(spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2"), (3, "c", "d2")], schema_ddl), path,
                      partition_by="day")
    schema = spark.createDataFrame([], schema_ddl).schema
    rows = spark.createDataFrame([(1, "a2", "d3"), (2, "b2", "d2")], schema_ddl)
    for _ in range(2):
        upsert_partitioned(rows, path, schema)
        stored = sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).collect())
        assert stored == [(1, "a2", "d3"), (2, "b2", "d2"), (3, "c", "d2")]
