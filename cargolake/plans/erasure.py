"""Erasure of deleted customers from the retained change logs, so that no rebuild of the mirrors brings their data back.

Which rows hold personal data of deleted customers is found with joins over the decoded logs; only messages that hold such
rows are written anew, all others keep their text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.functions import cdc
from cargolake.operators import decode
from cargolake.plans.mirror import latest_by_key
from cargolake.session import table_home
from cargolake.sources.topics import RECORD_SCHEMA, read_topic

CUSTOMERS, ADDRESSES, LINKS, WAYBILLS = "tbl_customer", "tbl_address", "tbl_consumer_address_map", "tbl_waybill"

# Personal data by table.
PERSONAL = {
    CUSTOMERS: ("name", "tel", "mobile", "email", "remark"),
    ADDRESSES: ("name", "tel", "mobile", "detail_addr", "gis_addr", "remark"),
    WAYBILLS: ("delivery_customer_name", "delivery_addr", "delivery_mobile", "delivery_tel", "remark"),
}

_number = re.compile(r'"\\u0000([-+.0-9eE]+)\\u0000"')

RECORD = ["topic", "kafka_partition", "kafka_offset"]


def deleted_customers(crm: DataFrame) -> DataFrame:
    """``customer``: ids whose latest change is a delete, from the changes of :func:`decode.canal_changes`."""
    return latest_by_key(crm.where(F.col("table_name") == CUSTOMERS)).where("op = 'delete'").select(F.col("id").alias("customer"))


def orphaned_addresses(crm: DataFrame, deleted: DataFrame) -> DataFrame:
    """``address``: ids of addresses that were only ever linked to deleted customers, outdated links included."""
    number = lambda c: F.col("image").getItem(c).try_cast("bigint")
    links = crm.where(F.col("table_name") == LINKS).select(number("address_id").alias("address"), number("consumer_id").alias("customer")).distinct()
    gone = deleted.select("customer", F.lit(True).alias("gone"))
    return (
        links.where("address is not null").join(gone, "customer", "left")
        .groupBy("address").agg(F.bool_and(F.coalesce("gone", F.lit(False))).alias("gone")).where("gone").select("address"))


def _without(value: str, rows: list[int], fields: tuple[str, ...], images: tuple[str, ...]) -> tuple[str, int]:
    """A message with these fields set to null in the marked rows, and how many values that erased.

    ``rows`` are places in ``images``, the names of single rows, or else in the lists ``data`` and ``old`` of the message.
    """
    # Numbers pass as marked text, so that they stay as they were written.
    number = lambda text: f"\0{text}\0"
    message, erased = json.loads(value, parse_int=number, parse_float=number), 0
    if images:
        found = [message.get(images[n]) for n in rows]
    else:
        found = [part[n] for part in (message.get("data"), message.get("old")) if isinstance(part, list) for n in rows if n < len(part)]
    for image in found:
        for field in fields:
            if isinstance(image, dict) and image.get(field) is not None:
                image[field] = None
                erased += 1
    return (_number.sub(r"\1", json.dumps(message)), erased) if erased else (value, 0)


def _erase(records: DataFrame, images: tuple[str, ...] = ()) -> DataFrame:
    """Records (``value, table_name, rows``) with their new value and the number of erased values."""

    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for values, tables, rows in batches:
            done = [_without(v, list(r), PERSONAL[t], images) for v, t, r in zip(values, tables, rows)]
            yield pd.DataFrame(done, columns=["value", "erased"])

    erased = F.pandas_udf(run, "value string, erased long")("value", "table_name", "rows")
    return decode.computed_once(records, erased, "_new").select(*RECORD, F.col("_new.value").alias("new_value"), F.col("_new.erased").alias("erased"))


def _marked(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows (record, ``table_name, place``) whose ``key`` is one of ``ids``."""
    return rows.join(ids.toDF(key), key, "left_semi").select(*RECORD, "table_name", "place")


def erase_customers(ogg: DataFrame, canal: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both change logs without the personal data of deleted customers, and the records that cannot be read.

    The first result has the columns of the logs with ``erased``, the number of values that became null; stored copies of a
    record are one. Records that cannot be read may hide such data, so they are only in the second. Blank ones stay.
    """
    ogg, canal = ogg.dropDuplicates(RECORD), canal.dropDuplicates(RECORD)
    ogg_read, canal_read = decode.with_ogg_envelope(ogg), decode.with_canal_envelope(canal)
    crm = decode.canal_changes_from_envelope(canal_read)
    deleted = deleted_customers(crm)

    number = lambda c: F.col("image").getItem(c).try_cast("bigint").alias(c)
    table = cdc.canal_table_name(F.col("_env.table")).alias("table_name")
    rows = canal_read.where("_parsable").select(*RECORD, table, F.posexplode("_env.data").alias("place", "image")).select(*RECORD, "table_name", "place", number("id"))
    of = lambda name: rows.where(F.col("table_name") == name)
    crm_rows = _marked(of(CUSTOMERS), "id", deleted).unionByName(_marked(of(ADDRESSES), "id", orphaned_addresses(crm, deleted)))
    bills = decode.with_ogg_envelope(decode.prefilter_tables(ogg, [WAYBILLS])).where("_parsable")
    bills = bills.select(*RECORD, F.lit(WAYBILLS).alias("table_name"), F.posexplode(F.array("_env.before", "_env.after")).alias("place", "image"))
    bill_rows = _marked(bills.select(*RECORD, "table_name", "place", number("cid")), "cid", deleted)

    def rewritten(log: DataFrame, read: DataFrame, marked: DataFrame, images: tuple[str, ...] = ()) -> DataFrame:
        places = marked.groupBy(*RECORD, "table_name").agg(F.sort_array(F.collect_set("place")).alias("rows"))
        kept = log.where(cdc.is_blank(F.col("value"))).unionByName(read.where("_parsable").select(*log.columns))
        return kept.join(_erase(log.join(places, RECORD), images), RECORD, "left").withColumns(
            {"value": F.coalesce("new_value", "value"), "erased": F.coalesce("erased", F.lit(0)).cast("bigint")}).drop("new_value")

    logs = rewritten(ogg, ogg_read, bill_rows, ("before", "after")).unionByName(rewritten(canal, canal_read, crm_rows))
    return logs, decode.rejects(ogg_read).unionByName(decode.rejects(canal_read))


def erase_deleted_customers_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Writes both retained change logs anew without the personal data of deleted customers; returns their records."""
    home = table_home(spark, "erased_logs", warehouse)
    columns = RECORD_SCHEMA.names
    logs, rejects = erase_customers(*[read_topic(spark, source_dir, name).select(*columns) for name in ("ogg_messages", "canal_messages")])
    logs = logs.select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value", "erased")
    logs.write.mode("overwrite").partitionBy("topic").parquet(f"{home}/logs")
    rejects.write.mode("overwrite").parquet(f"{home}/rejects")
    return spark.read.schema(logs.schema).parquet(f"{home}/logs").select(*logs.columns)
