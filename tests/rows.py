"""Current tables from rows that a test states (all content is made up for the tests)."""

from __future__ import annotations

import pyarrow as pa

from cargolake import schemas

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "timestamp": pa.timestamp("us")}


class Rows:
    """Stands for a mirror store: tables not named are empty, columns not named are NULL."""

    def __init__(self, spark, **tables: list[dict]):
        self.spark, self.tables = spark, tables

    def table(self, table: str, exclude: tuple[str, ...] = ()):
        fields = pa.schema([(column, ARROW_TYPES[kind]) for column, kind in schemas.columns(table)])
        rows = pa.Table.from_pylist(self.tables.get(table, []), schema=fields)
        return self.spark.createDataFrame(rows, schemas.struct_type(table)).drop(*exclude)
