"""Sorts with limits, latest row per key, unions and schema differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def order_limit(df: DataFrame, by: Sequence[Column], n: int) -> DataFrame:
    """First ``n`` rows under a multi-key order (planned as a per-task top-k, then a merge).

    Pass ``asc_nulls_last`` / ``desc_nulls_last`` columns for SQL-style null
    placement.
    """
    return df.orderBy(*by).limit(n)


def latest_per_key(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str],
                   lower=None, upper=None) -> DataFrame:
    """The latest row per key (optionally within [lower, upper)), in one aggregation.

    ``max_by`` over a struct keeps the partial aggregation before the shuffle,
    so a key with many rows is reduced per task first.
    """
    if lower is not None:
        df = df.filter(F.col(time) >= F.lit(lower))
    if upper is not None:
        df = df.filter(F.col(time) < F.lit(upper))
    latest = F.max_by(F.struct(F.col(time).alias("_t"), *[F.col(c) for c in cols]), F.col(time))
    return df.groupBy(*keys).agg(latest.alias("_l")).select(*keys, F.col("_l._t").alias(time), *[F.col(f"_l.{c}").alias(c) for c in cols])


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """SQL ``UNION``: by position, duplicates removed."""
    return a.union(b).distinct()


def schema_diff(spark: SparkSession, old: DataFrame, new: DataFrame) -> DataFrame:
    """(column, change) for columns added to or removed from ``new`` relative to ``old``."""
    before = spark.createDataFrame([(c,) for c in old.columns], "column string")
    after = spark.createDataFrame([(c,) for c in new.columns], "column string")
    added = after.exceptAll(before).withColumn("change", F.lit("added"))
    removed = before.exceptAll(after).withColumn("change", F.lit("removed"))
    return added.unionByName(removed)
