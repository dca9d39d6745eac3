"""The mirror store: current state of all 51 source tables, built from the change topics.

Layout: one Parquet dataset partitioned by ``table_name`` with columns
``id, seq, ord, op, image``. ``image`` is the row image as a text map, ``seq``
the change position as shown to users and ``ord`` the text key that orders
changes (GoldenGate ``pos``; for CRM rows ``es``, batch id and row position,
zero-padded). Deleted keys stay as tombstones (``op = 'delete'``) so that a late
or replayed older change can never revive them; readers filter them out.

Readers ask for one table and get partition pruning plus a typed projection,
so a detail job reads only the tables it joins.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolake import schemas
from cargolake.functions import cdc
from cargolake.functions.casting import typed_image
from cargolake.operators import decode, state
from cargolake.session import new_run_dir
from cargolake.sources.topics import read_table, read_topic

OGG_TOPICS = ("ogg_base_load", "ogg_messages")
CANAL_TOPICS = ("canal_messages",)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("seq", T.StringType()),
        T.StructField("ord", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("image", decode.TEXT_MAP),
        T.StructField("table_name", T.StringType()),
    ]
)
_CHANGE_COLUMNS = ["table_name", "id", "seq", "ord", "op", "image"]

# Rows of one table with ids in the same range of this length are compared by one task.
ID_RANGE = 4096


def ogg_store_changes(records: DataFrame) -> DataFrame:
    """GoldenGate records -> store-shaped changes of the 48 registry tables."""
    return ogg_store_changes_from_envelope(decode.with_ogg_envelope(records))


def ogg_store_changes_from_envelope(enveloped: DataFrame) -> DataFrame:
    changes = decode.known_tables(decode.ogg_changes_from_envelope(enveloped))
    return changes.select("table_name", "id", "seq", F.col("seq").alias("ord"), "op", "image")


def canal_store_changes(records: DataFrame) -> DataFrame:
    """Canal records -> store-shaped row changes of the three CRM tables."""
    return canal_store_changes_from_envelope(decode.with_canal_envelope(records))


def canal_store_changes_from_envelope(enveloped: DataFrame) -> DataFrame:
    changes = decode.canal_changes_from_envelope(enveloped)
    return changes.where(F.col("table_name").isin(list(schemas.CRM_TABLES))).select(*_CHANGE_COLUMNS)


def latest_by_key(changes: DataFrame) -> DataFrame:
    """Latest change per (table_name, id), tombstones kept.

    Changes are first dealt out by table and range of ids. Comparing them in the task that decodes them would sort all the
    row images that it holds, many times the size of its input, and spill them. Rows of one table stay together, which
    compresses well and gives small tables few files. With scattered ids it is a partitioning by key.
    """
    dealt = changes.withColumn("_ids", F.expr(f"id div {ID_RANGE}")).repartition("table_name", "_ids")
    return state.latest_changes(dealt, ["table_name", "_ids", "id"], order="ord", carry=["seq", "op", "image"]).drop("_ids")


def source_envelopes(spark: SparkSession, source_dir: str, tables: Collection[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(GoldenGate, Canal) records of the retained topics with their envelopes decoded.

    With ``tables``, only records of these tables are decoded, chosen by the envelope's table field.
    """
    cols = ["topic", "kafka_partition", "kafka_offset", "value"]
    ogg = None
    for name in OGG_TOPICS:
        df = read_topic(spark, source_dir, name).select(*cols)
        ogg = df if ogg is None else ogg.unionByName(df)
    canal = read_topic(spark, source_dir, CANAL_TOPICS[0]).select(*cols)
    if tables is not None:
        ogg = decode.prefilter_tables(ogg, sorted(set(tables) - set(schemas.CRM_TABLES)))
        canal = decode.prefilter_tables(canal, sorted(set(tables) & set(schemas.CRM_TABLES)), table_name=cdc.canal_table_name)
    return decode.with_ogg_envelope(ogg), decode.with_canal_envelope(canal)


def changes_from_envelopes(ogg: DataFrame, canal: DataFrame) -> DataFrame:
    return ogg_store_changes_from_envelope(ogg).unionByName(canal_store_changes_from_envelope(canal))


def source_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """All changes of both topics in store shape, read from retained topic tables."""
    return changes_from_envelopes(*source_envelopes(spark, source_dir))


class MirrorStore:
    """Read access to a mirror store folder.

    With ``typed_path``, current rows of each table are also kept as one typed
    Parquet table per source table, so typed reads prune to the columns a job
    uses instead of reading whole row images.
    """

    def __init__(self, spark: SparkSession, path: str, typed_path: str | None = None,
                 typed_tables: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path
        self.typed_path = typed_path
        self.typed_tables = set(typed_tables)

    def latest(self, table: str | None = None) -> DataFrame:
        """Latest change per key, tombstones included, optionally for one table."""
        df = self.spark.read.schema(STORE_SCHEMA).parquet(self.path)
        return df if table is None else df.where(F.col("table_name") == table)

    def state(self, table: str | None = None) -> DataFrame:
        """Live rows (table_name, id, seq, image)."""
        return state.live(self.latest(table)).select("table_name", "id", "seq", "image")

    def table(self, table: str, exclude: tuple[str, ...] = ()) -> DataFrame:
        """Current rows of one table, typed by the registry; text that does not fit its type is NULL."""
        keep = [c for c, _ in schemas.columns(table) if c not in exclude]
        if self.typed_path and table in self.typed_tables:
            return self.spark.read.schema(schemas.struct_type(table)).parquet(f"{self.typed_path}/{table}").select(*keep)
        return self.state(table).select(*typed_image(F.col("image"), table, exclude))


def write_store(latest: DataFrame, path: str) -> None:
    """Writes the output of :func:`latest_by_key` partitioned by table; it is written as dealt out there, without a shuffle."""
    (
        latest.select(*[f.name for f in STORE_SCHEMA.fields])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("table_name")
        .parquet(path)
    )


def write_typed(store: MirrorStore, target: str) -> tuple[str, ...]:
    """Writes the live rows of every table present in ``store`` as typed tables ``<target>/<table>``.

    Each table reads only its own partition of the store; the tables present
    are listed from the store's partition folders (at most the 51 registry tables).
    """
    from cargolake.sources.layout import committed_partitions

    present = sorted(t for t in committed_partitions(store.spark, store.path, "table_name") if t in schemas.TABLES)

    def write(table: str) -> None:
        store.state(table).select(*typed_image(F.col("image"), table)).write.mode("overwrite").parquet(
            f"{target}/{table}")

    run_concurrently(write, present)
    return tuple(present)


def run_concurrently(job, items, threads: int = 8) -> None:
    """Submits one Spark job per item from a few driver threads, so small jobs share the cluster's cores."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=threads) as pool:
        for future in [pool.submit(job, item) for item in items]:
            future.result()


def build_mirror(
    spark: SparkSession, source_dir: str, target: str, write_rejects: bool = True, typed: bool = True,
    tables: Collection[str] | None = None, before: dt.datetime | None = None,
) -> MirrorStore:
    """Rebuilds every mirror table from retained topics in one batch run.

    One shuffle computes the latest change of every key of every table; the
    result is written once, partitioned by table. With ``typed``, each table's
    live rows are then also written as a typed, column-pruned table. Unparsable
    records go to ``<target>/_rejects`` in a pass of their own, so the decoded history is never held.
    ``tables`` restricts the store to these tables, and ``before`` (UTC) to changes made before that time.
    """
    ogg, canal = source_envelopes(spark, source_dir, tables)
    if write_rejects:
        decode.rejects(ogg).unionByName(decode.rejects(canal)).write.mode("overwrite").parquet(f"{target}/_rejects")
    if before is not None:
        ogg = ogg.where(F.col("_env.op_ts").try_cast("timestamp_ntz") < F.lit(str(before)).cast("timestamp_ntz"))
        canal = canal.where(F.col("_env.es").try_cast("bigint") < int(before.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
    write_store(latest_by_key(changes_from_envelopes(ogg, canal)), f"{target}/store")
    store = MirrorStore(spark, f"{target}/store")
    if not typed:
        return store
    present = write_typed(store, f"{target}/typed")
    return MirrorStore(spark, store.path, f"{target}/typed", present)


_BUILT: dict[tuple, dict[frozenset[str], MirrorStore]] = {}
_BUILD_LOCK = threading.Lock()


def topic_state(spark: SparkSession, source_dir: str) -> tuple:
    """What the topic files hold now: rows, latest change and a checksum of file names, sizes and times.

    Reads file metadata only; one aggregate per topic, whatever the number of files.
    """
    file = [f"_metadata.file_{part}" for part in ("path", "size", "modification_time")]
    return tuple(
        tuple(read_table(spark, source_dir, name).select(*file).agg(
            F.count(F.lit(1)), F.max("file_modification_time"),
            F.sum(F.pmod(F.xxhash64("file_path", "file_size", "file_modification_time"), F.lit(1_000_003)))).first())
        for name in (*OGG_TOPICS, *CANAL_TOPICS))


def mirror_for(spark: SparkSession, source_dir: str, *tables: str) -> MirrorStore:
    """The mirror store of ``source_dir``, shared by the jobs of an application until the topics' files change.

    A job that names the ``tables`` it reads gets a store that holds at least these; if none is there yet, only their
    messages are decoded.
    """
    wanted = frozenset(tables or schemas.TABLES)
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), topic_state(spark, source_dir))
    with _BUILD_LOCK:
        built = _BUILT.setdefault(key, {})
        for held, store in built.items():
            if wanted <= held:
                return store
        built[wanted] = build_mirror(spark, source_dir, new_run_dir(spark, "mirror"), write_rejects=False, tables=tables or None)
        return built[wanted]


def mirror_batch_rebuild_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill or repair: rebuild all mirror tables from the retained change topics.

    Returns one row per live (table_name, id) with the position and image of its latest change.
    """
    store = build_mirror(spark, source_dir, new_run_dir(spark, "mirror_rebuild"))
    return store.state().select("table_name", "id", "seq", "image")
