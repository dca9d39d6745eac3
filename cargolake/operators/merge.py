"""Keyed table mutations expressed as joins.

Plain Parquet cannot be updated in place, so every mutation takes the current
table and a change DataFrame and returns the new table; callers write it whole
or per partition. All joins are equi-joins on the key, planned by Spark as
shuffle or broadcast joins; none collects a key group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolake.operators.state import latest_changes, live

OPS = ("insert", "update", "delete")


def insert_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Adds rows with new keys. Returns (new table, rejects): rows whose key exists are not applied."""
    keys = list(keys)
    rows = rows.select(*target.columns)
    rejects = rows.join(target.select(*keys), keys, "left_semi")
    fresh = rows.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh), rejects


def upsert(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replaces or inserts whole rows by key; NULL values in ``rows`` overwrite."""
    keys = list(keys)
    rows = rows.select(*target.columns)
    return target.join(rows.select(*keys), keys, "left_anti").unionByName(rows)


def update_rows(target: DataFrame, patch: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Overwrites only ``columns`` of existing keys, NULL included; absent keys add no row."""
    keys = list(keys)
    side = patch.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_matched"))
    joined = target.join(side, keys, "left")
    return joined.select(
        *[
            (F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c))
            for c in target.columns
        ]
    )


def delete_keys(target: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deletes rows by key; keys absent from the target change nothing."""
    keys = list(keys)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return target.join(keys_df.select(*keys).where(present), keys, "left_anti")


def checked_op(op: Column) -> Column:
    """Lower-cased operation; an unknown operation fails the job instead of being guessed."""
    low = F.lower(op)
    return F.when(low.isin(*OPS), low).otherwise(F.raise_error(F.concat(F.lit("unknown change operation: "), op)))


def apply_changes(
    state: DataFrame, changes: DataFrame, keys: Sequence[str], op_col: str = "op", seq_col: str = "seq"
) -> DataFrame:
    """Applies a mixed insert/update/delete log to a keyed state, last change per key winning by position.

    ``state`` carries ``op_col`` and ``seq_col`` for every key, deletes included
    as tombstones, so a late change older than one already applied loses, and
    replaying or re-splitting the log gives the same state. Use
    :func:`cargolake.operators.state.live` for the visible table.
    """
    keys = list(keys)
    changes = changes.select(*state.columns).withColumn(op_col, checked_op(F.col(op_col)))
    carry = [c for c in state.columns if c not in keys]
    return latest_changes(state.unionByName(changes), keys, order=seq_col, carry=carry)


def visible(state: DataFrame, op_col: str = "op", seq_col: str = "seq") -> DataFrame:
    """The table readers see: live rows without the bookkeeping columns."""
    return live(state, op_col).drop(op_col, seq_col)


def evolve_columns(df: DataFrame, add: Mapping[str, tuple[str, object]] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Adds columns back-filled with a default (name -> (type, default)) and drops others."""
    out = df.drop(*drop)
    for name, (type_name, default) in (add or {}).items():
        out = out.withColumn(name, F.lit(default).cast(type_name))
    return out


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Sets columns on every row where ``predicate`` is true; false or NULL rows are unchanged."""
    return df.withColumns(
        {c: F.when(predicate, v.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, v in assignments.items()}
    )
