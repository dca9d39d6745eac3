"""Relational building blocks: projections, lookups, spreads, facets and orderings.

Every function maps DataFrames to a DataFrame with built-in expressions, so
Catalyst pushes filters and projections to the scan and plans the joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_TAGS = count()


def project(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Selects, renames, casts and adds literal columns in one projection (output name -> expression)."""
    return df.select(*[(F.col(e) if isinstance(e, str) else e).alias(name) for name, e in mapping.items()])


def scan_where(df: DataFrame, columns: Sequence[str], predicates: Sequence[Column | str]) -> DataFrame:
    """Projection with AND-ed predicates; a predicate that is NULL drops the row."""
    cond = reduce(lambda a, b: a & b, [F.expr(p) if isinstance(p, str) else p for p in predicates], F.lit(True))
    return df.where(cond).select(*columns)


def query_by_example(df: DataFrame, example: Mapping[str, object], key: str = "id", limit: int | None = None) -> DataFrame:
    """Rows equal to the example on every field it sets (``None`` means unset); NULL never matches.

    With ``limit``, only the first rows by key are returned (a top-n, not a cap on work).
    """
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in example.items() if v is not None], F.lit(True))
    out = df.where(cond)
    return out.orderBy(F.col(key).asc_nulls_last()).limit(limit) if limit is not None else out


def greatest_per_key(df: DataFrame, key: str, order: str = "id") -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order`` value.

    A to-many side of a lookup is reduced this way before the join, so a fact row
    never multiplies. ``max_by`` combines map-side, so hot keys stay cheap.
    """
    carry = [c for c in df.columns if c != key]
    if not carry:
        return df.where(F.col(key).isNotNull()).distinct()
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*carry), F.col(order)).alias("_w"))
        .select(key, *[F.col("_w").getField(c).alias(c) for c in carry])
    )


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str | Column,
    dim_key: str,
    columns: Mapping[str, str],
    broadcast: bool = False,
) -> DataFrame:
    """Left join adding dimension columns (output name -> dimension column); unmatched facts stay.

    ``dim`` must hold at most one row per ``dim_key`` (see :func:`greatest_per_key`).
    """
    tag = f"_k{next(_TAGS)}"
    side = dim.select(F.col(dim_key).alias(tag), *[F.col(c).alias(o) for o, c in columns.items()])
    if broadcast:
        side = F.broadcast(side)
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    return fact.join(side, fk == F.col(tag), "left").drop(tag)


def linked_dimension(bridge: DataFrame, dim: DataFrame, bridge_key: str, bridge_ref: str, dim_key: str,
                     columns: Mapping[str, str]) -> DataFrame:
    """Dimension columns per ``bridge_key``, through the greatest-id link of each key."""
    link = greatest_per_key(bridge.select("id", bridge_key, bridge_ref), bridge_key)
    return lookup(link, dim, bridge_ref, dim_key, columns).select(bridge_key, *columns)


def lookup_via(
    fact: DataFrame,
    bridge: DataFrame,
    dim: DataFrame,
    fact_key: str,
    bridge_key: str,
    bridge_ref: str,
    dim_key: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Left join through a many-to-many bridge: the bridge keeps its greatest-id row per key first.

    So a fact row never multiplies, whatever the number of links (a customer with
    several addresses gets the address of its greatest link id).
    """
    linked = linked_dimension(bridge, dim, bridge_key, bridge_ref, dim_key, columns)
    return lookup(fact, linked, fact_key, bridge_key, {c: c for c in columns})


def distinct_days(df: DataFrame, day: str = "day") -> DataFrame:
    """The distinct non-NULL days present in a table (the partitions a refresh must rebuild)."""
    return df.select(day).where(F.col(day).isNotNull()).distinct()


def to_documents(df: DataFrame, id_col: str = "id", time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Turns rows into id-keyed JSON documents of all their columns (times as ``time_format`` text)."""
    options = {"timestampNTZFormat": time_format, "timestampFormat": time_format}
    return df.select(F.col(id_col).alias("id"), F.to_json(F.struct(*df.columns), options).alias("doc"))


def code_slice(codes: DataFrame, code_type: int) -> DataFrame:
    """One dictionary slice as (code_num, code, code_desc): the greatest-id row per integer code."""
    sl = codes.where(F.col("type") == code_type).select(
        F.col("code").try_cast("bigint").alias("code_num"), "code", "code_desc", "id"
    )
    return greatest_per_key(sl, "code_num").drop("id")


def decode_code(df: DataFrame, slice_: DataFrame, column: str | Column, label: str, code_as: str | None = None,
           code_type: str = "int", broadcast: bool = True) -> DataFrame:
    """Adds the label of a code from a dictionary slice; a number matches the code text as an integer.

    With ``code_as``, the matched code itself is also added (NULL when nothing matches).
    """
    cols = {label: "code_desc"}
    side = slice_.withColumn("_code_typed", F.col("code").try_cast(code_type))
    if code_as:
        cols[code_as] = "_code_typed"
    return lookup(df, side, column, "code_num", cols, broadcast=broadcast)


def count_by(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Row count per group, or of the whole table."""
    return df.groupBy(*keys).count() if keys else df.select(F.count(F.lit(1)).alias("count"))


def daily_spread(
    detail: DataFrame,
    day: str,
    dims: Sequence[tuple[str, str]],
    total: str | None = None,
    sums: bool = False,
) -> DataFrame:
    """Per day, how evenly rows spread over the values of several dimensions.

    For each (label, column) the day's rows are counted per value (NULL is a value
    like any other); ``max_<label>_total``, ``min_<label>_total`` and the mean
    rounded half up, ``avg_<label>_total``, summarize those counts. ``total``
    names an optional day row count; ``sums`` adds ``sum_<label>_total``.

    One plan for all days and dimensions: rows are fanned out once per
    dimension, counted with a map-side partial aggregate, then folded per day.
    NULL days are skipped.
    """
    cells = detail.where(F.col(day).isNotNull()).select(
        F.col(day).alias("_day"),
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("dim"), F.col(c).cast("string").alias("val")) for i, (_, c) in enumerate(dims)])
        ).alias("_c"),
    )
    counts = cells.groupBy("_day", F.col("_c.dim").alias("dim"), F.col("_c.val").alias("val")).agg(F.count(F.lit(1)).alias("n"))
    per_dim = counts.groupBy("_day", "dim").agg(
        F.max("n").alias("mx"), F.min("n").alias("mn"), F.round(F.avg("n"), 0).alias("av"), F.sum("n").alias("sm")
    )
    aggs: list[Column] = []
    if total:
        aggs.append(F.max(F.when(F.col("dim") == 0, F.col("sm"))).cast("bigint").alias(total))
    for i, (label, _) in enumerate(dims):

        def pick(c: str, i: int = i) -> Column:
            return F.max(F.when(F.col("dim") == i, F.col(c)))

        if sums:
            aggs.append(pick("sm").cast("bigint").alias(f"sum_{label}_total"))
        aggs.append(pick("mx").cast("bigint").alias(f"max_{label}_total"))
        aggs.append(pick("mn").cast("bigint").alias(f"min_{label}_total"))
        aggs.append(pick("av").cast("double").alias(f"avg_{label}_total"))
    return per_dim.groupBy(F.col("_day").alias("id")).agg(*aggs)


def facet_counts(df: DataFrame, predicate: Column, fields: Sequence[str]) -> DataFrame:
    """Total hits and per-value counts of chosen fields over the rows matching a filter.

    Returns (field, value, hits) with a ``_total`` row, also when no row matches; values are decimal text.
    Rows fan out once per facet and one aggregate counts all facets in a single pass.
    """
    hits = df.where(predicate)
    cells = hits.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields],
            )
        ).alias("_c")
    )
    facets = cells.groupBy(F.col("_c.field").alias("field"), F.col("_c.value").alias("value")).agg(
        F.count(F.lit(1)).alias("hits")
    )
    total = hits.agg(F.count(F.lit(1)).alias("hits"))
    return facets.unionByName(total.select(F.lit("_total").alias("field"), F.lit(None).cast("string").alias("value"), "hits"))


def with_total(counts: DataFrame, key: str, total: str = "*") -> DataFrame:
    """Adds a row with the sum of all counts (the column after ``key``) to a table of counts; 0 for an empty table."""
    (number,) = [c for c in counts.columns if c != key]
    return counts.unionByName(counts.agg(F.coalesce(F.sum(number), F.lit(0)).alias(number)).withColumn(key, F.lit(total)))


def order_by_created(df: DataFrame, limit: int, created: str = "cdt", key: str = "id") -> DataFrame:
    """The first ``limit`` rows by creation time, NULLs first, ties by key, with a 1-based rank.

    ``orderBy(...).limit(n)`` plans a distributed top-n (each task keeps n rows),
    so no full sort or single-task gather of the table happens.
    """
    top = df.orderBy(F.col(created).asc_nulls_first(), F.col(key).asc_nulls_first()).limit(limit)
    w = Window.orderBy(F.col(created).asc_nulls_first(), F.col(key).asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *top.columns)


def recode(df: DataFrame, column: str, mapping: Mapping[object, str], default: str, out: str) -> DataFrame:
    """Maps a column's values through ``mapping``; values outside it, NULL included, get ``default``."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(out, F.coalesce(F.try_element_at(m, F.col(column)), F.lit(default)))
