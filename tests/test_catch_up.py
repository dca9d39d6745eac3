"""Catching up the stored express bill tables, compared with full builds by reference SQL over the logs then and now."""

import duckdb
import pytest

import compare
from cargolake.plans import catch_up, reports
from cargolake.reference_sql import reference_sql

AS_OF = catch_up.AS_OF


def _bills(source, before=None):
    """Detail rows by id from the changes before a time, or from all."""
    con = duckdb.connect()
    for name in ("ogg_messages", "ogg_base_load", "canal_messages"):
        time = "TRY_CAST(TRY_CAST(value AS JSON)->>'op_ts' AS TIMESTAMP)"
        if name == "canal_messages":
            time = "make_timestamp(1000 * TRY_CAST(TRY_CAST(value AS JSON)->>'es' AS BIGINT))"
        only = f"WHERE json_valid(value) AND {time} < TIMESTAMP '{before}'" if before else ""
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet') {only}")
    found = con.execute(reference_sql("express_bill_detail"))
    columns = [d[0] for d in found.description]
    return {row[0]: dict(zip(columns, row)) for row in found.fetchall()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_tables_catch_up_with_all_changes(spark, scratch_dir, scale):
    source = compare.data_dir(scale)
    old, new = _bills(source, AS_OF), _bills(source)
    expected = []
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        changed = sorted(c for c in a if a[c] != b[c]) if a and b else None
        if changed != []:
            expected.append((key, "update" if changed else "delete" if a else "insert", changed, a and a["day"], b and b["day"]))
    got = catch_up.express_bill_detail_catch_up_job(spark, source, warehouse=scratch_dir).collect()
    assert expected and compare.diff(got, expected) == ""

    stored = spark.read.option("basePath", f"{scratch_dir}/express_bill_detail").parquet(f"{scratch_dir}/express_bill_detail")
    stored = stored.withColumn("day", stored["day"].cast("string"))
    assert compare.diff(stored.select(*next(iter(new.values()))).collect(), [tuple(r.values()) for r in new.values()]) == ""
    report = spark.read.parquet(f"{scratch_dir}/express_bill_daily_report")
    assert compare.diff(report.collect(), reports.express_bill_summary(stored).select(*report.columns).collect()) == ""
    assert catch_up.express_bill_detail_catch_up_job(spark, source, warehouse=scratch_dir).count() == 0
