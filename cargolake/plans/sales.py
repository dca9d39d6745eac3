"""Reports on what customers bring in: revenue per company and month, and how many customers ship again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolake.operators.relational import lookup
from cargolake.plans.details import Tables, bill_outlets
from cargolake.plans.mirror import mirror_for

MONEY = "decimal(18,2)"


def _total(amount: str) -> Column:
    """Sum of money amounts, 0 where there is none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias(amount)


def company_revenue(t: Tables) -> DataFrame:
    """Per month of creation and delivery company: bills, their packages, list amount, discount and revenue.

    A package linked to a bill several times counts once for it. Bills without packages count with amounts of 0, bills
    without a known company under a NULL name. Packages are summed up per bill before they meet the bills.
    """
    links = t.table("tbl_consumer_sender_info").select("express_bill_id", "pkg_id").where("express_bill_id is not null").distinct()
    amounts = {"list_amount": "amount", "discount": "coupon_amount", "revenue": "actual_amount"}
    packages = t.table("tbl_express_package").select(F.col("id").alias("pkg_id"), *[F.col(c).cast(MONEY).alias(o) for o, c in amounts.items()])
    sent = links.join(packages, "pkg_id").groupBy("express_bill_id").agg(F.count("*").alias("packages"), *[F.sum(c).alias(c) for c in amounts])

    bills = t.table("tbl_express_bill").where("cdt is not null").select("id", "express_number", F.date_format("cdt", "yyyy-MM").alias("month"))
    bills = lookup(bills, sent, "id", "express_bill_id", {c: c for c in ("packages", *amounts)})
    bills = lookup(bills, bill_outlets(t), "express_number", "pw_bill", {"company_name": "company_name"})
    return bills.groupBy("month", "company_name").agg(
        F.count("*").alias("bills"), F.coalesce(F.sum("packages"), F.lit(0).cast("bigint")).alias("packages"), *[_total(c) for c in amounts])


def monthly_company_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per delivery company over all current express bills."""
    return company_revenue(mirror_for(
        spark, source_dir, "tbl_express_bill", "tbl_consumer_sender_info", "tbl_express_package", "tbl_pkg", "tbl_dot", "tbl_company_dot_map",
        "tbl_company"))


def retention_cohorts(t: Tables) -> DataFrame:
    """Customers by the month of their first shipment, followed through every month up to the latest shipment.

    A customer's shipments are summed up by month first, so that a large merchant is one row a month in all that follows.
    """
    packages = t.table("tbl_express_package").where("cdt is not null").select(
        "id", F.trunc("cdt", "month").alias("month"), F.col("actual_amount").cast(MONEY).alias("revenue"))
    senders = t.table("tbl_consumer_sender_info").where("ciid is not null").select("ciid", "pkg_id")
    active = senders.join(packages, F.col("pkg_id") == F.col("id")).groupBy("ciid", "month").agg(
        F.count("*").alias("shipments"), F.sum("revenue").alias("revenue"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("ciid")))
    found = active.groupBy("cohort", "month").agg(
        F.count("*").alias("active"), F.sum("shipments").alias("shipments"), _total("revenue"))

    # From here on there is at most one row for every two months.
    every = found.groupBy("cohort").agg(F.max(F.when(F.col("cohort") == F.col("month"), F.col("active"))).alias("customers"), F.max("month").alias("last"))
    every = every.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0))))
    every = every.select("cohort", "customers", F.explode(F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("month"))
    none = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
    return every.join(found, ["cohort", "month"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"), F.date_format("month", "yyyy-MM").alias("month"),
        F.months_between("month", "cohort").cast("int").alias("age"), "customers", none("active"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("retention"), none("shipments"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))


def customer_retention_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of all customers that ever sent a package."""
    return retention_cohorts(mirror_for(spark, source_dir, "tbl_consumer_sender_info", "tbl_express_package"))
