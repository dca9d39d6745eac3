"""Change topics and line feeds, read as batch tables or as streams.

Production jobs subscribe to Kafka; retained topic dumps (one row per consumed
record with ``value``, ``topic``, ``kafka_partition``, ``kafka_offset`` and
``kafka_ts``) are read as Parquet for backfills, repairs and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolake.session import table_path

DECODE_PARTITIONS_CONF = "cargolake.decode.partitions"

# Columns of a retained topic dump.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampNTZType()),
    ]
)

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_table(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Full scan of one input table, optionally projected (the projection reaches the scan)."""
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Spreads a batch input over as many partitions as the setting ``cargolake.decode.partitions`` says.

    Decoding JSON is CPU bound, and a topic dump written as one large row group is parsed by one task. For such
    inputs the setting buys parallel decoding with a shuffle. It is off by default, whatever the size of the input.
    """
    partitions = df.sparkSession.conf.get(DECODE_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df


def read_topic(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A retained topic table, spread for decoding if the session asks for it."""
    return spread(read_table(spark, source_dir, name))


def read_change_stream(
    spark: SparkSession,
    source: str,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming change records with a string ``value``.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) it subscribes to
    topic ``source``; otherwise ``source`` is a folder or file of retained records.
    """
    if kafka_options is not None:
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", source)
            .options(**kafka_options)
            .load()
        )
        return raw.select(
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").cast("timestamp_ntz").alias("kafka_ts"),
        )
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_line_stream(
    spark: SparkSession,
    source: str,
    socket: tuple[str, int] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded text lines as a ``value`` column, from a socket feed or retained line files."""
    if socket is not None:
        host, port = socket
        return spark.readStream.format("socket").option("host", host).option("port", port).load()
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
