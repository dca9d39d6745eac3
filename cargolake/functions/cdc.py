"""Column expressions for change messages.

They are plain built-in expressions, so the same code serves batch and
streaming inputs and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that makes a message blank: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK_PATTERN = r"^[ \t\n\x0B\f\r]*$"

# A run of upper-case ASCII letters followed by a dot: the schema prefix of a GoldenGate table name.
SCHEMA_PREFIX_PATTERN = r"[A-Z]+\."


def is_blank(value: Column) -> Column:
    """True when the message is NULL or holds only white space."""
    return value.isNull() | value.rlike(BLANK_PATTERN)


def looks_like_object(value: Column) -> Column:
    """Cheap structural check that the trimmed text is delimited as one JSON object.

    JSON parsing in Spark stops after the first complete value, so text such as
    ``{"a":1} trailing`` would otherwise count as parsable.
    """
    return value.rlike(r"^[ \t\n\r]*\{") & value.rlike(r"\}[ \t\n\r]*$")


def is_one_object(value: Column) -> Column:
    """True when the text is one complete JSON object with nothing but white space around it."""
    listed = F.json_array_length(F.concat(F.lit("["), value, F.lit("]")))
    return looks_like_object(value) & F.coalesce(listed == 1, F.lit(False))


def ogg_table_name(raw_table: Column) -> Column:
    """Removes every schema prefix (``SHIPDB.tbl_pkg`` -> ``tbl_pkg``); case is kept."""
    return F.regexp_replace(raw_table, SCHEMA_PREFIX_PATTERN, "")


def canal_table_name(raw_table: Column) -> Column:
    """Replaces a leading ``crm_`` by ``tbl_``; other names are unchanged."""
    return F.when(
        raw_table.startswith("crm_"), F.concat(F.lit("tbl_"), raw_table.substr(5, 1 << 30))
    ).otherwise(raw_table)


def normalize_op(raw_op: Column) -> Column:
    """Maps I/INSERT, U/UPDATE, D/DELETE to insert/update/delete; anything else, NULL included, is insert."""
    return (
        F.when(raw_op.isin("U", "UPDATE"), F.lit("update"))
        .when(raw_op.isin("D", "DELETE"), F.lit("delete"))
        .otherwise(F.lit("insert"))
    )


def canal_seq(es: Column, batch_id: Column, row_pos: Column) -> Column:
    """Text position of a CRM row change: 13-digit es, 19-digit batch id, row position."""
    return F.concat_ws(
        ":",
        F.lpad(es.cast("string"), 13, "0"),
        F.lpad(batch_id.cast("string"), 19, "0"),
        row_pos.cast("string"),
    )
