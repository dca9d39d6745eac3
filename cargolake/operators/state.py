"""Current state of keyed tables from their change logs.

The last change per key wins by log position. It is one ``groupBy`` with
``max_by``: Spark combines map-side first, so a hot key (one merchant sending a
tenth of all bills) is reduced inside each task before the shuffle, and no group
is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_changes(
    changes: DataFrame,
    keys: list[str],
    order: str = "seq",
    carry: list[str] | None = None,
) -> DataFrame:
    """Latest change per key by ``order``, deletes kept as tombstones.

    ``carry`` lists the columns kept from the winning change (default: all but the keys).
    Re-sent copies share their position and content, so they collapse to one.
    """
    carry = carry or [c for c in changes.columns if c not in keys]
    if order not in carry:
        carry = [order, *carry]
    winner = F.max_by(F.struct(*[F.col(c) for c in carry]), F.col(order)).alias("_w")
    keyed = F.col(order).isNotNull()
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    return (
        changes.where(keyed)
        .groupBy(*keys)
        .agg(winner)
        .select(*keys, *[F.col("_w").getField(c).alias(c) for c in carry])
    )


def live(latest: DataFrame, op: str = "op") -> DataFrame:
    """Rows whose latest change is not a delete."""
    return latest.where(F.col(op) != F.lit("delete"))


def current_state(changes: DataFrame, keys: list[str], order: str = "seq", carry: list[str] | None = None) -> DataFrame:
    """Per key the latest change by position; keys whose latest change is a delete are absent."""
    return live(latest_changes(changes, keys, order, carry))


def state_as_of(changes: DataFrame, keys: list[str], time_col: str, at: str, order: str = "seq") -> DataFrame:
    """State as it stood at ``at``: only changes whose time text is <= ``at`` count."""
    return current_state(changes.where(F.col(time_col) <= F.lit(at)), keys, order)
