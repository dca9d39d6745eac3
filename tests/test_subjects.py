"""Detail tables against rows written out by hand, and the laws of the subject refresh. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from cargolake.plans import details, refresh, reports
from rows import Rows

AS_OF = dt.date(2026, 6, 1)
YESTERDAY, EARLIER = dt.datetime(2026, 5, 31, 12), dt.datetime(2026, 5, 1, 8)

TABLES = {
    "tbl_codes": [
        {"id": 1, "type": 18, "code": "2", "code_desc": "app"}, {"id": 2, "type": 17, "code": "1", "code_desc": "phone"},
        {"id": 3, "type": 1, "code": "2", "code_desc": "other"}],
    "tbl_customer": [{"id": 10, "name": " Ann ", "type": 1}, {"id": 11, "name": "Bo", "type": 2}],
    "tbl_address": [{"id": 20, "detail_addr": "old street"}, {"id": 21, "detail_addr": "new street"}],
    "tbl_consumer_address_map": [
        {"id": 1, "consumer_id": 10, "address_id": 20}, {"id": 2, "consumer_id": 10, "address_id": 21},
        {"id": 3, "consumer_id": 12, "address_id": 20}],
    "tbl_company": [{"id": 30, "company_name": "North"}, {"id": 31, "company_name": "South"}],
    "tbl_dot": [{"id": 40, "dot_name": "Harbour"}],
    "tbl_company_dot_map": [{"id": 1, "dot_id": 40, "company_id": 31}, {"id": 2, "dot_id": 40, "company_id": 30}],
    "tbl_pkg": [{"id": 1, "pw_bill": "E1", "pw_dot_id": 99}, {"id": 2, "pw_bill": "E1", "pw_dot_id": 40}],
    "tbl_courier": [{"id": 50, "name": "Cy", "dot_id": 40}],
    "tbl_express_bill": [
        {"id": 1, "express_number": "E1", "cid": 10, "eid": 50, "order_channel_id": 2, "order_terminal_type": 1, "cdt": YESTERDAY},
        {"id": 2, "express_number": "E2", "cid": 12, "eid": 51, "order_channel_id": 5, "order_terminal_type": 5, "cdt": EARLIER},
        {"id": 3}],
    "tbl_warehouse": [{"id": 60, "name": "Depot"}],
    "tbl_company_warehouse_map": [{"id": 1, "warehouse_id": 60, "company_id": 30}, {"id": 2, "warehouse_id": 61, "company_id": 31}],
    "tbl_waybill": [
        {"id": 1, "waybill_number": "W1", "express_bill_number": "E1", "cid": 10, "eid": 50, "cdt": YESTERDAY},
        {"id": 2, "waybill_number": "W2", "cdt": EARLIER}],
    "tbl_transport_record": [
        {"id": 1, "pw_waybill_number": "W1", "sw_id": 99, "ew_id": 99, "cdt": EARLIER},
        {"id": 2, "pw_waybill_number": "W1", "sw_id": 60, "ew_id": 61, "cdt": YESTERDAY}],
    "tbl_transport_tool": [{"id": 70, "license_plate": "P 1"}, {"id": 71, "license_plate": "P 2"}],
    "tbl_dot_transport_tool": [
        {"id": 1, "transport_tool_id": 70, "dot_id": 40, "cdt": YESTERDAY}, {"id": 2, "transport_tool_id": 71, "dot_id": 40, "cdt": EARLIER}],
    "tbl_warehouse_transport_tool": [{"id": 1, "transport_tool_id": 70, "warehouse_id": 60, "cdt": YESTERDAY}],
}


def _values(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).orderBy("id").collect()]


def test_express_bills_take_the_greatest_link_and_keep_unmatched_facts(spark):
    found = details.express_bill_detail(Rows(spark, **TABLES))
    assert _values(found, "id", "cname", "type", "caddress", "ename", "dot_id", "dot_name", "company_name", "order_channel_name",
                   "order_terminal_type", "order_terminal_type_name", "day") == [
        (1, " Ann ", 1, "new street", "Cy", 40, "Harbour", "North", "app", 1, "phone", "2026-05-31"),
        (2, None, None, "old street", None, None, None, None, None, None, None, "2026-05-01"),
        (3, None, None, None, None, None, None, None, None, None, None, None)]


def test_waybills_take_both_warehouses_of_their_last_leg(spark):
    found = details.waybill_detail(Rows(spark, **TABLES))
    assert _values(found, "id", "cname", "ename", "dot_id", "sw_id", "sw_name", "sw_company_id", "sw_company_name", "ew_id", "ew_name",
                   "ew_company_id", "ew_company_name", "day") == [
        (1, " Ann ", "Cy", 40, 60, "Depot", 30, "North", 61, None, 31, "South", "20260531"),
        (2, None, None, None, None, None, None, None, None, None, None, None, "20260501")]


def test_transport_records_take_the_company_of_their_warehouse(spark):
    found = details.warehouse_detail(Rows(spark, **TABLES))
    assert _values(found, "id", "sw_id", "sw_name", "company_id", "company_name", "day") == [
        (1, 99, None, None, None, "20260501"), (2, 60, "Depot", 30, "North", "20260531")]


def _stored(spark, warehouse: str, subject: refresh.Subject) -> list[list[str]]:
    tables = [spark.read.parquet(f"{warehouse}/{subject.name}_{kind}") for kind in ("detail", "daily_report")]
    return [sorted(str(row) for row in table.collect()) for table in tables]


@pytest.mark.parametrize("subject", refresh.SUBJECTS, ids=lambda s: s.name)
def test_a_repeated_daily_run_changes_nothing_and_a_full_run_replaces_it(spark, scratch_dir, subject):
    t = Rows(spark, **TABLES)
    rows = refresh.refresh_daily(spark, t, f"{scratch_dir}/a", AS_OF, subject)
    assert {row.day for row in rows.collect()} == {subject.day_before(AS_OF)}
    once = _stored(spark, f"{scratch_dir}/a", subject)
    assert len(once[0]) == len(once[1]) == 1
    refresh.refresh_daily(spark, t, f"{scratch_dir}/a", AS_OF, subject)
    assert _stored(spark, f"{scratch_dir}/a", subject) == once
    for warehouse in ("a", "b"):
        refresh.refresh_full(spark, t, f"{scratch_dir}/{warehouse}", subject)
    assert _stored(spark, f"{scratch_dir}/a", subject) == _stored(spark, f"{scratch_dir}/b", subject)


def test_customers_keep_one_kpi_row_per_day(spark, scratch_dir):
    t = Rows(spark, **TABLES)
    for day in (AS_OF, AS_OF, AS_OF + dt.timedelta(days=1)):
        refresh.refresh_customers(spark, t, scratch_dir, day)
    assert _values(spark.read.parquet(f"{scratch_dir}/customer_kpi_report"), "id", "customer_count") == [("20260601", 2), ("20260602", 2)]


def test_the_bill_subject_names_every_table_that_it_reads(spark):
    read = set()

    class Recorded(Rows):
        def table(self, table, exclude=()):
            read.add(table)
            return super().table(table, exclude)

    details.express_bill_detail(Recorded(spark))
    assert sorted(read) == sorted(details.EXPRESS_BILL_TABLES)


def test_the_warehouse_report_decodes_only_the_tables_that_it_reads(spark, monkeypatch):
    read, named = set(), set()

    class Recorded(Rows):
        def table(self, table, exclude=()):
            read.add(table)
            return super().table(table, exclude)

    monkeypatch.setattr(reports, "mirror_for", lambda spark, source_dir, *tables: named.update(tables) or Recorded(spark))
    monkeypatch.setattr(reports, "_report_job", lambda spark, name, detail, *_: detail)
    reports.warehouse_daily_report_job(spark, "unused")
    assert read and sorted(named) == sorted(read)
