"""Plan shape: built-in expressions only, no cartesian products, pruning reaches the scans."""

import re

import pytest

import compare
from cargolake.plans import details, reports
from cargolake.plans.mirror import mirror_for
from cargolake.sources.layout import write_keyed_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store(spark):
    return mirror_for(spark, compare.data_dir("sf0.01"))


@pytest.mark.parametrize("build", [details.express_bill_detail, details.waybill_detail, details.warehouse_detail,
                                   details.customer_detail])
def test_detail_plans_stay_in_the_jvm_without_cartesian_products(store, build):
    plan = _plan(build(store))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_mirror_reads_prune_to_one_table(store):
    plan = store.spark.read.parquet(store.path).where("table_name = 'tbl_pkg'")._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert filters and "table_name" in filters.group(1) and "tbl_pkg" in filters.group(1)


def test_report_of_one_day_prunes_the_detail_partitions(spark, store, scratch_dir):
    stored = write_keyed_table(details.express_bill_detail(store), f"{scratch_dir}/detail", partition_by="day")
    plan = _plan(reports.express_bill_summary(stored.where("day = '2026-05-31'")))
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert filters and "day" in filters.group(1) and "2026-05-31" in filters.group(1)


def test_daily_report_is_one_plan_for_all_days(store):
    plan = _plan(reports.express_bill_summary(details.express_bill_detail(store)))
    assert plan.count("Expand") == 0 and "Generate" in plan
