"""Typed projection of text values.

Change images arrive as ``map<string,string>``. These helpers turn a text value
into its source type with NULL, never an error or 0, where the text does not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolake import schemas

# Layout of time text inside change images and exports.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def to_int(text: Column, type_name: str = "bigint") -> Column:
    """Integer from text that is an optional sign and digits (padding allowed); NULL otherwise."""
    return text.try_cast(type_name)


def to_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp without zone; impossible dates give NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DATETIME_PATTERN), trimmed.try_cast("timestamp_ntz"))


def cast_text(text: Column, type_name: str) -> Column:
    """Casts one text value to a registry type name."""
    if type_name == "string":
        return text
    if type_name in ("bigint", "int"):
        return to_int(text, type_name)
    if type_name == "double":
        return F.when(~text.rlike("[dDfF]\\s*$"), text.try_cast("double"))  # a type suffix is no part of a number
    if type_name == "timestamp":
        return to_datetime(text)
    raise ValueError(f"unsupported type {type_name!r}")


def typed_image(image: Column, table: str, exclude: tuple[str, ...] = (), null_numbers_as_zero: bool = False) -> list[Column]:
    """One typed column per registry column of ``table``, read from a text map by name.

    Unknown keys of the image are ignored; a missing key or JSON null gives NULL.
    ``null_numbers_as_zero`` turns missing numbers into 0 for consumers that need
    the behaviour of primitive-typed entities (0 can be a real code, so NULL is the default).
    """
    out = []
    for c, t in schemas.columns(table):
        if c in exclude:
            continue
        col = cast_text(image.getItem(c), t)
        if null_numbers_as_zero and t in ("bigint", "int", "double"):
            col = F.coalesce(col, F.lit(0).cast(schemas.spark_type(t)))
        out.append(col.alias(c))
    return out

