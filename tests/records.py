"""Builders of small change-record DataFrames for tests (all content is made up for the tests)."""

from __future__ import annotations

import json

from cargolake.sources.topics import RECORD_SCHEMA


def ogg(table: str, op: str, pos: int, before: dict | None = None, after: dict | None = None,
        op_ts: str = "2026-01-02 10:00:00.000000") -> str:
    msg = {"table": f"SHIPDB.{table}", "op_type": op, "op_ts": op_ts, "current_ts": op_ts.replace(" ", "T"),
           "pos": f"{pos:020d}"}
    if before is not None:
        msg["before"] = before
    if after is not None:
        msg["after"] = after
    return json.dumps(msg)


def canal(table: str, typ: str, es: int, batch: int, data: list[dict] | None, old: list[dict] | None = None,
          ddl: bool = False) -> str:
    return json.dumps({"data": data, "database": "crm", "es": es, "id": batch, "isDdl": ddl, "old": old,
                       "table": table, "ts": es + 1, "type": typ})


def frame(spark, values: list[str | None], topic: str = "parcels"):
    rows = [(None, v, topic, 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)
