from __future__ import annotations

import json

from cargolake.plans.mirror import STORE_SCHEMA, latest_by_key, mirror_for
from cargolake.sources.topics import RECORD_SCHEMA


def test_records_added_between_two_calls_are_seen(spark, scratch_dir):
    """The messages are made up for the test."""

    def add(topic: str, *ids: int) -> None:
        rows = [
            (None, json.dumps({"table": "SHIPDB.tbl_pkg", "op_type": "I", "pos": f"{i:020d}", "after": {"id": i}}), "parcels", 0, i, None)
            for i in ids]
        spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(f"{scratch_dir}/{topic}.parquet")

    add("ogg_base_load")
    add("canal_messages")
    add("ogg_messages", 1, 2)
    first = mirror_for(spark, scratch_dir)
    assert first.state().count() == 2
    assert mirror_for(spark, scratch_dir) is first
    add("ogg_messages", 3)
    assert sorted(r.id for r in mirror_for(spark, scratch_dir).table("tbl_pkg").collect()) == [1, 2, 3]


def test_row_images_are_shuffled_once_and_not_sorted_before(spark, scratch_dir):
    """The changes are made up for the test: ids close together, far apart, negative and missing."""
    ids = [1, 2, 5000, -1, -5000, 2**62, None]
    rows = [(i, str(n), str(n), "update", {"n": str(n)}, table) for table in ("tbl_pkg", "tbl_waybill") for n in (1, 3, 2) for i in ids]
    spark.createDataFrame(rows, STORE_SCHEMA).write.parquet(f"{scratch_dir}/changes")
    latest = latest_by_key(spark.read.parquet(f"{scratch_dir}/changes"))
    found = sorted((r.table_name, r.id, r.seq, r.image["n"]) for r in latest.collect())
    assert found == sorted((table, i, "3", "3") for table in ("tbl_pkg", "tbl_waybill") for i in ids if i is not None)
    above, *below = latest_by_key(spark.read.parquet(f"{scratch_dir}/changes"))._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert len(below) == 1
    assert "Sort" in above and "Sort" not in below[0]
