"""Jobs over single mirrored tables: projections, scans, lookups, facets, orderings and layout.

Each reads the current state of one source table from the mirror store (one
partition of it, pruned at the scan) and runs one relational operator on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.functions.casting import to_datetime
from cargolake.functions.dates import with_elapsed
from cargolake.operators import relational
from cargolake.operators.state import current_state
from cargolake.plans.ingest import typed_change_rows_job
from cargolake.plans.mirror import mirror_for
from cargolake.session import new_run_dir
from cargolake.sources import layout


def project_and_cast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles projected in one pass: rename, strict integer casts, date part and a literal source tag."""
    vehicles = mirror_for(spark, source_dir, "tbl_transport_tool").state("tbl_transport_tool")
    img = F.col("image")
    return relational.project(
        vehicles,
        {
            "id": img["id"].try_cast("bigint"),
            "plate": img["license_plate"],
            "given_load": F.trim(img["given_load"]).try_cast("int"),
            "state": F.trim(img["state"]).try_cast("int"),
            "buy_day": F.to_date(to_datetime(img["buy_dt"])),
            "source": F.lit("fleet"),
        },
    )


def scan_where_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parcels that are heavy, mid-priced, of two product names, marked fragile or not, and consistently couponed."""
    packages = mirror_for(spark, source_dir, "tbl_express_package").table("tbl_express_package")
    return relational.scan_where(
        packages,
        ["id", "cid", "name", "weight", "actual_amount"],
        [
            F.col("weight") > 5,
            F.col("actual_amount").between(10, 100),
            F.col("name").isin("electronics", "parts"),
            F.col("is_fragile").isNotNull(),
            (F.col("coupon_amount") == 0) | F.col("coupon_id").isNotNull(),
        ],
    )


COURIER_EXAMPLE = {"dot_id": 1, "state": 1, "name": None, "job_num": None}


def query_by_example_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 50 couriers by id of outlet 1 in state 1 (fields left unset constrain nothing)."""
    couriers = mirror_for(spark, source_dir, "tbl_courier").table("tbl_courier")
    found = relational.query_by_example(couriers, COURIER_EXAMPLE, key="id", limit=50)
    return found.select("id", "name", "dot_id", "state")


def facet_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hit total and per-value counts of channel and terminal over waybills with transform type 1."""
    waybills = mirror_for(spark, source_dir, "tbl_waybill").table("tbl_waybill")
    return relational.facet_counts(waybills, F.col("transform_type") == 1, ["order_channel_id", "order_terminal_type"])


def order_by_created_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 earliest-created express bills, NULL creation times first, ties by id."""
    bills = mirror_for(spark, source_dir, "tbl_express_bill").table("tbl_express_bill")
    return relational.order_by_created(bills.select("id", "cdt"), 100).select("rank", "id", "cdt")


CUSTOMER_TYPE_LABELS = {1: "individual", 2: "business"}


def recode_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer type labels from a caller mapping with a default, and the next registration channel number."""
    customers = mirror_for(spark, source_dir, "tbl_customer").table("tbl_customer")
    labelled = relational.recode(customers, "type", CUSTOMER_TYPE_LABELS, "other", "type_label")
    return labelled.select(
        "id", "type", "type_label", (F.col("reg_channel_id").try_cast("int") + F.lit(1)).alias("reg_channel_next")
    )


def row_count_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current row count of every mirrored table, each table on its own row, plus a grand total '*'."""
    live = mirror_for(spark, source_dir).state()
    return relational.with_total(live.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count")), "table_name")


ELAPSED_AS_OF = dt.datetime(2026, 3, 1)


def elapsed_between_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elapsed time, earlier/later, in-effect flag and shifted times of every transport record."""
    records = mirror_for(spark, source_dir, "tbl_transport_record").table("tbl_transport_record")
    return with_elapsed(records, "start_vehicle_dt", "predict_arrivals_dt", ELAPSED_AS_OF).select(
        "id", "elapsed_ms", "elapsed_days", "earlier", "later", "in_effect", "start_plus_1d", "arrival_minus_30m"
    )


def partitioned_layout_write_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transport records stored by month of creation and 3 hash buckets of id, read back with the layout columns."""
    records = mirror_for(spark, source_dir, "tbl_transport_record").table("tbl_transport_record")
    return layout.write_partitioned(records, new_run_dir(spark, "partitioned_layout"), hash_by="id", buckets=3, range_by="cdt")


DISTANCE_BOUNDS = [100, 500]


def distance_range_layout_job(spark: SparkSession, source_dir: str, bounds: list[int] = DISTANCE_BOUNDS) -> DataFrame:
    """Transport records stored by ranges of their distance and 5 hash buckets of id, read back with the layout columns."""
    records = mirror_for(spark, source_dir, "tbl_transport_record").table("tbl_transport_record")
    return layout.write_ranges(records, new_run_dir(spark, "distance_ranges"), "distance", bounds, hash_by="id", buckets=5)


def ensure_and_drop_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creates a keyed express bill table from the typed change rows' schema, fills it, then drops it; returns that schema.

    The table takes the latest row of every current bill and must refuse a row without a key.
    """
    changes = typed_change_rows_job(spark, source_dir)
    rows = changes.drop("kafka_partition", "kafka_offset", "seq")
    path = new_run_dir(spark, "ensure_and_drop") + "/tbl_express_bill"
    schema = layout.ensure_table(spark, rows, path, keys=["id"], drop=("op",))
    again = layout.ensure_table(spark, rows, path, keys=["id"], drop=("op",))
    if again != schema or spark.read.schema(schema).parquet(path).columns != schema.names:
        raise RuntimeError(f"table at {path} does not have the schema it was created with")
    held = layout.write_keyed_table(current_state(changes, ["id"]).select(*schema.names), path, mode="append").count()
    without_key = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    try:
        layout.write_keyed_table(without_key, path, mode="append")
    except PySparkException as refused:
        if "NULL key id" not in str(refused):
            raise
    if spark.read.schema(schema).parquet(path).count() != held:
        raise RuntimeError(f"table at {path} took a row without a key")
    layout.drop_table(spark, path)
    # Files read back as nullable, so the declared schema of the created table is reported.
    described = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(described, "ordinal int, column_name string, data_type string, nullable boolean")


def calendar_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension of every day on which a current express bill was created (ISO weeks, month/quarter/year bounds)."""
    from cargolake.functions.dates import calendar_table

    bills = mirror_for(spark, source_dir, "tbl_express_bill").table("tbl_express_bill")
    return calendar_table(bills.where(F.col("cdt").isNotNull()).select(F.to_date("cdt").alias("day")))
