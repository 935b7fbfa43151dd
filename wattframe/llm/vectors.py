"""What vector searches share: usable rows, their split into shards, and the merge of results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.llm.shared import durable


def usable_vectors(rows: DataFrame, convert: Column) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part in a search.

    Null vectors and those with null or non-finite components are left out, as are rows
    without an id. Of rows that share an id, the one with the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return durable(valid.select("vec_id", convert.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector")))


def spread(rows: DataFrame, column: str, parts: int, other: str, other_parts: int, *kept: str) -> DataFrame:
    """Give each row one part of its own side and a copy for every part of the other side.

    Vectors of different lengths have no inner product, so their length is part of the key.
    """
    own = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(column)
    every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other)
    return rows.select("vec_id", "vector", *kept, own, every, F.size("vector").alias("length"))


def parts_of(rows: int, most: int, least: int = 1) -> int:
    return max(least, math.ceil(rows / most))


def best(found: DataFrame, k: int, *kept: str) -> DataFrame:
    """Merge what the shards found: the k highest scores of each query, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", *kept)
