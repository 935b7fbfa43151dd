"""Aggregations: time buckets, extents, de-duplication and structured aggregate reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattframe.functions.times import BUCKET_ORIGIN, time_bucket

_AGGS = {
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
}


def _agg(kind: str, col: str) -> Column:
    if kind == "count":
        return F.count(F.lit(1)) if col == "*" else F.count(F.col(col))
    return _AGGS[kind](F.col(col))


def time_bucket_agg(
    df: DataFrame,
    time: str,
    width: str,
    keys: Sequence[str],
    aggregates: Mapping[str, tuple[str, str] | Column],
    zoned: bool = False,
    origin: str = BUCKET_ORIGIN,
    bucket_name: str = "time",
) -> DataFrame:
    """Aggregate per fixed-width time bucket and key; empty buckets are absent.

    Partial aggregation runs before the shuffle, so a hot key costs one row per
    task and bucket, not one per input row.
    """
    bucket = time_bucket(F.col(time), width, zoned=zoned, origin=origin).alias(bucket_name)
    exprs = [(a if isinstance(a, Column) else _agg(*a)).alias(name) for name, a in aggregates.items()]
    return df.groupBy(bucket, *keys).agg(*exprs)


_OPS = {
    "eq": lambda c, v: c == v,
    "neq": lambda c, v: c != v,
    "gt": lambda c, v: c > v,
    "gte": lambda c, v: c >= v,
    "lt": lambda c, v: c < v,
    "lte": lambda c, v: c <= v,
    "like": lambda c, v: c.like(v),
    "in": lambda c, v: c.isin(list(v)),
    "not_in": lambda c, v: ~c.isin(list(v)),
    "is_null": lambda c, v: c.isNull(),
    "not_null": lambda c, v: c.isNotNull(),
}


def filter_rows(df: DataFrame, filters: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Apply (column, operator, value) predicates; all must hold.

    Values are cast to the column's type so the comparisons stay typed and
    reach the Parquet scan as pushed filters.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    for column, op, value in filters:
        c = F.col(column)
        if op in ("is_null", "not_null"):
            df = df.filter(_OPS[op](c, None))
            continue
        if op in ("in", "not_in"):
            df = df.filter(_OPS[op](c, [F.lit(v).cast(types[column]) for v in value]))
            continue
        v = F.lit(value)
        if column in types and op not in ("like",):
            v = v.cast(types[column])
        df = df.filter(_OPS[op](c, v))
    return df


def select_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    filters: Sequence[tuple[str, str, object]] = (),
    limit: int | None = None,
) -> DataFrame:
    """A read described by structured arguments: filters, group columns, aggregates, limit."""
    out = filter_rows(df, filters).groupBy(*group_by).agg(
        *[_agg(kind, col).alias(name) for name, (kind, col) in aggregates.items()]
    )
    return out.limit(limit) if limit is not None else out


def time_extent(df: DataFrame, time: str, keys: Sequence[str] = (), default=None) -> DataFrame:
    """Earliest and latest time per key (or of the whole table); ``default`` when empty."""
    first, last = F.min(time), F.max(time)
    if default is not None:
        first = F.coalesce(first, F.lit(default))
        last = F.coalesce(last, F.lit(default))
    return df.groupBy(*keys).agg(first.alias("first"), last.alias("latest"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def dedupe_keep(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under an explicit order (never an arbitrary one)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")
