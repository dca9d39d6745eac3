"""Streaming laws: any micro-batch split, restarts after failures and replays give the same state."""

import json
import os
import random

from pyspark.sql import functions as F
from cargolake.plans.mirror import build_mirror, latest_by_key, ogg_store_changes
from cargolake.sources.topics import RECORD_SCHEMA
from records import ogg


def _write_files(spark, rows, schema, folder, parts):
    """Writes ``rows`` as ``parts`` files in one folder (a file stream reads one folder, not sub-folders)."""
    spark.createDataFrame(rows, schema).repartition(parts).write.mode("overwrite").parquet(folder)
    return folder


def _change_log(seed=11, n=80):
    """A made-up GoldenGate log with updates, deletes, late arrivals, copies and junk."""
    rng = random.Random(seed)
    values = []
    for pos in range(n):
        key = rng.randint(1, 12)
        op = rng.choice(["I", "U", "U", "D", "INSERT", "DELETE"])
        img = {"id": key, "pw_bill": f"E{pos}", "pw_dot_id": rng.randint(1, 3)}
        before, after = (img, None) if op in ("D", "DELETE") else (None, img)
        values.append(ogg("tbl_pkg", op, pos, before=before, after=after))
    values += rng.sample(values, 8) + ["   ", None, '{"table":"SHIPDB.tbl_pkg","af']
    rng.shuffle(values)
    return [(None, v, "parcels", 0, i, None) for i, v in enumerate(values)]


def _state(df):
    return sorted((r.table_name, r.id, r.seq) for r in df.collect())


def _expected(spark, rows):
    """Current rows of a log by one batch computation."""
    changes = ogg_store_changes(spark.createDataFrame(rows, RECORD_SCHEMA))
    return _state(latest_by_key(changes).where(F.col("op") != "delete"))


def test_batch_mirror_rejects_bad_records(spark, scratch_dir):
    rows = _change_log(seed=9, n=20)
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    for name in ("ogg_base_load", "ogg_messages", "canal_messages"):
        part = rows if name == "ogg_messages" else []
        spark.createDataFrame(part, RECORD_SCHEMA).coalesce(1).write.parquet(f"{src}/{name}.parquet")
    store = build_mirror(spark, src, f"{scratch_dir}/mirror")
    assert spark.read.parquet(f"{scratch_dir}/mirror/_rejects").count() == 1
    assert store.table("tbl_pkg").count() == store.state("tbl_pkg").count()
