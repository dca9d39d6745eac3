"""Search documents equal the typed current rows of express bills and waybills, deleted rows having none."""

import datetime as dt
import json

import pytest

import compare
from cargolake.reference_sql import SQL_DIR


def _current_rows(source, table):
    prefix = (SQL_DIR / "current_tables.sql").read_text().rstrip().rstrip(",")
    cols, rows = compare.duckdb_rows(prefix + f"\nSELECT * FROM {table}", source)
    return {r[0]: dict(zip(cols, r)) for r in rows}


def _as_doc_value(v):
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return v


def test_layout_write_keeps_rows_and_places_them_by_month_and_bucket(spark):
    from pyspark.sql import functions as F

    from cargolake.plans.tables import partitioned_layout_write_job

    source = compare.data_dir("sf0.01")
    out = partitioned_layout_write_job(spark, source)
    current = _current_rows(source, "tbl_transport_record")
    rows = out.collect()
    assert len(rows) == len(current)
    for r in rows:
        expected = current[r.id]
        assert all(r[c] == expected[c] for c in expected), r.id
        assert r.month == (expected["cdt"].strftime("%Y-%m") if expected["cdt"] else None)
        assert r.bucket in (0, 1, 2)
    months = out.select("month", F.date_format("cdt", "yyyy-MM").alias("m")).where("month <> m").count()
    assert months == 0


def test_ensure_and_drop_reports_the_created_schema(spark):
    from cargolake import schemas
    from cargolake.plans.tables import ensure_and_drop_table_job

    rows = ensure_and_drop_table_job(spark, compare.data_dir("sf0.01")).orderBy("ordinal").collect()
    expected_types = {"bigint": "bigint", "int": "int", "string": "string", "timestamp": "timestamp_ntz"}
    assert [(r.column_name, r.data_type, r.nullable) for r in rows] == [
        (c, expected_types[t], c != "id") for c, t in schemas.columns("tbl_express_bill")
    ]


def test_a_null_key_fails_a_keyed_write(spark, scratch_dir):
    from cargolake.sources.layout import write_keyed_table

    bad = spark.createDataFrame([(1, "a"), (None, "b")], "id bigint, v string")
    with pytest.raises(Exception):
        write_keyed_table(bad, f"{scratch_dir}/t")


def test_times_do_not_depend_on_the_session_time_zone(spark):
    from cargolake.plans.keyed import update_where_job

    source = compare.data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = {r.id: (r.udt, r.cdt) for r in update_where_job(spark, source).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    plain = {r.id: (r.udt, r.cdt) for r in update_where_job(spark, source).collect()}
    assert shifted == plain
    assert dt.datetime(2026, 1, 1) in {u for u, _ in plain.values()}
