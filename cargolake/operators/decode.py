"""Decoding of GoldenGate and Canal change messages.

All steps are column expressions over the record DataFrame (``from_json``,
``posexplode``, ``regexp_replace``), so they work on batch and streaming input
alike and never leave the JVM. Decoded images stay ``map<string,string>``:
payloads are dynamic until projected onto a registry schema, and numbers in
Canal payloads are quoted, so a typed ``from_json`` would lose them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolake import schemas
from cargolake.functions import cdc

TEXT_MAP = T.MapType(T.StringType(), T.StringType())
_CORRUPT = "_corrupt_record"

OGG_ENVELOPE = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("op_type", T.StringType()),
        T.StructField("op_ts", T.StringType()),
        T.StructField("current_ts", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("before", TEXT_MAP),
        T.StructField("after", TEXT_MAP),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

# Numbers and flags are read as text and cast later, so that a quoted one does not make the whole event unreadable.
CANAL_ENVELOPE = T.StructType(
    [
        T.StructField("data", T.ArrayType(TEXT_MAP)),
        T.StructField("database", T.StringType()),
        T.StructField("es", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("isDdl", T.StringType()),
        T.StructField("old", T.ArrayType(TEXT_MAP)),
        T.StructField("table", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}

# A JSON number that is the value of a field, after the whole quoted name of the field. What follows a quote that closes
# a text is white space or a sign, and no name starts so; text values that look like numbers or fields stay as they are.
_NUMBER = r'([{,]\s*"[^"\\\s,:}\]][^"\\]*+"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'

# Envelope field that only needs the table name, read without a full decode.
_TABLE_ONLY = T.StructType([T.StructField("table", T.StringType())])


def drop_blank(df: DataFrame, value: str = "value") -> DataFrame:
    """Drops records whose message is NULL or only white space; keeps everything else as is."""
    return df.where(~cdc.is_blank(F.col(value)))


def _envelope(value: Column, schema: T.StructType) -> Column:
    return F.from_json(value, schema, _JSON_OPTIONS)


def numbers_as_written(value: Column) -> Column:
    """A JSON text with its field numbers quoted, so that reading them as text keeps ``1.50`` and ``1E3`` as they are."""
    return F.regexp_replace(value, _NUMBER, '$1"$2"')


def _parsable(env: Column, value: Column) -> Column:
    return env.isNotNull() & env.getField(_CORRUPT).isNull() & cdc.is_one_object(value)


def computed_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Adds ``expr`` as column ``name`` so that it is evaluated once per row.

    Catalyst pushes filters below a projection by copying the projected
    expression into each predicate, so a filter that tests a parsed message in
    several ways would parse it several times. A one-element ``explode`` is a
    generator node: predicates on its output stay above it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_ogg_envelope(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``_env`` (decoded envelope, parsed once) and ``_parsable`` to non-blank records."""
    v = F.col(value)
    return computed_once(drop_blank(df, value), _envelope(numbers_as_written(v), OGG_ENVELOPE), "_env").withColumn(
        "_parsable", _parsable(F.col("_env"), v)
    )


def with_canal_envelope(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``_env`` (decoded envelope, parsed once) and ``_parsable`` to non-blank records."""
    v = F.col(value)
    return computed_once(drop_blank(df, value), _envelope(v, CANAL_ENVELOPE), "_env").withColumn(
        "_parsable", _parsable(F.col("_env"), v)
    )


def rejects(enveloped: DataFrame) -> DataFrame:
    """Non-blank records that do not decode, with their position and text unchanged."""
    return enveloped.where(~F.col("_parsable")).select("topic", "kafka_partition", "kafka_offset", "value")


def parse_ogg(df: DataFrame, value: str = "value") -> DataFrame:
    """Decodes GoldenGate envelopes of parsable records; images stay text maps.

    Output: kafka_partition, kafka_offset, table, op_type, op_ts, current_ts, pos, before, after.
    """
    return ogg_from_envelope(with_ogg_envelope(df, value))


def ogg_from_envelope(enveloped: DataFrame) -> DataFrame:
    """Envelope columns of the parsable records of :func:`with_ogg_envelope` output."""
    env = enveloped.where("_parsable")
    return env.select(
        "kafka_partition",
        "kafka_offset",
        *[F.col("_env").getField(c).alias(c) for c in ("table", "op_type", "op_ts", "current_ts", "pos", "before", "after")],
    )


def parse_canal(df: DataFrame, value: str = "value") -> DataFrame:
    """Decodes Canal envelopes: one row per element of ``data``, in order.

    Schema changes (``isDdl``) and events without data give no rows. ``old`` is
    the element of the event's ``old`` list at the same position, or NULL.
    """
    return canal_from_envelope(with_canal_envelope(df, value))


def canal_from_envelope(enveloped: DataFrame) -> DataFrame:
    """One row per element of ``data`` of the parsable, non-DDL events of :func:`with_canal_envelope` output."""
    env = enveloped.where("_parsable").select("kafka_partition", "kafka_offset", "_env.*")
    env = env.where(~F.coalesce(F.lower("isDdl") == "true", F.lit(False)))
    rows = env.select(
        "kafka_partition",
        "kafka_offset",
        "table",
        "type",
        "database",
        F.col("es").try_cast("bigint").alias("es"),
        F.col("id").try_cast("bigint").alias("batch_id"),
        "old",
        F.posexplode("data").alias("row_pos", "data"),
    )
    return rows.select(
        "kafka_partition",
        "kafka_offset",
        "table",
        "type",
        "database",
        "es",
        "batch_id",
        F.col("row_pos").cast("int").alias("row_pos"),
        "data",
        F.get(F.col("old"), F.col("row_pos")).alias("old"),
    )


def row_image(decoded: DataFrame) -> DataFrame:
    """The image a GoldenGate change carries: ``after``, else ``before``; changes with neither are dropped."""
    image = F.coalesce(F.col("after"), F.col("before"))
    return decoded.withColumn("image", image).where(F.col("image").isNotNull())


def prefilter_tables(df: DataFrame, names: list[str], value: str = "value",
                     table_name: Callable[[Column], Column] = cdc.ogg_table_name) -> DataFrame:
    """Keeps records of chosen tables by reading only the envelope's table field.

    The cheap one-field decode runs before any full parse, so other tables'
    payloads are never materialised.
    """
    table = F.from_json(F.col(value), _TABLE_ONLY, {"allowSingleQuotes": "false"}).getField("table")
    return df.where(
        F.coalesce(table_name(table).isin(list(names)) & cdc.looks_like_object(F.col(value)), F.lit(False))
    )


def ogg_changes(df: DataFrame, value: str = "value") -> DataFrame:
    """Normalized GoldenGate changes with their image and key.

    Output: table_name, raw_table, raw_op, op, seq (pos), op_ts, id, image,
    before, after, kafka_partition, kafka_offset. Only changes with an image.
    """
    return ogg_changes_from_envelope(with_ogg_envelope(df, value))


def ogg_changes_from_envelope(enveloped: DataFrame) -> DataFrame:
    """:func:`ogg_changes` of records already decoded by :func:`with_ogg_envelope`."""
    decoded = row_image(ogg_from_envelope(enveloped))
    return decoded.select(
        cdc.ogg_table_name(F.col("table")).alias("table_name"),
        F.col("table").alias("raw_table"),
        F.col("op_type").alias("raw_op"),
        cdc.normalize_op(F.col("op_type")).alias("op"),
        F.col("pos").alias("seq"),
        "op_ts",
        F.col("image").getItem("id").try_cast("bigint").alias("id"),
        "image",
        "before",
        "after",
        "kafka_partition",
        "kafka_offset",
    )


def canal_changes(df: DataFrame, value: str = "value") -> DataFrame:
    """Normalized CRM row changes: one per element of an event's data.

    Output: table_name, raw_table, raw_op, op, id, es, batch_id, row_pos, seq,
    ord (a text key that sorts like ``(es, batch_id, row_pos)``), image, old,
    kafka_partition, kafka_offset.
    """
    return canal_changes_from_envelope(with_canal_envelope(df, value))


def canal_changes_from_envelope(enveloped: DataFrame) -> DataFrame:
    """:func:`canal_changes` of records already decoded by :func:`with_canal_envelope`."""
    rows = canal_from_envelope(enveloped)
    return rows.select(
        cdc.canal_table_name(F.col("table")).alias("table_name"),
        F.col("table").alias("raw_table"),
        F.col("type").alias("raw_op"),
        cdc.normalize_op(F.col("type")).alias("op"),
        F.col("data").getItem("id").try_cast("bigint").alias("id"),
        "es",
        "batch_id",
        "row_pos",
        cdc.canal_seq(F.col("es"), F.col("batch_id"), F.col("row_pos")).alias("seq"),
        F.concat_ws(
            ":",
            F.lpad(F.col("es").cast("string"), 13, "0"),
            F.lpad(F.col("batch_id").cast("string"), 19, "0"),
            F.lpad(F.col("row_pos").cast("string"), 10, "0"),
        ).alias("ord"),
        F.col("data").alias("image"),
        "old",
        "kafka_partition",
        "kafka_offset",
    )


def route_tables(changes: DataFrame, tables: tuple[str, ...] = schemas.OGG_TABLES) -> dict[str, DataFrame]:
    """Splits a mixed change log into one log per registry table; unknown tables are ignored.

    Callers persist ``changes`` first so that the input is read once for all tables.
    """
    return {t: changes.where(F.col("table_name") == t) for t in tables}


def known_tables(changes: DataFrame, tables: tuple[str, ...] = schemas.OGG_TABLES) -> DataFrame:
    """Changes of registry tables only (one filter instead of one per table)."""
    return changes.where(F.col("table_name").isin(list(tables)))
