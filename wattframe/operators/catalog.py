"""Catalog and data-quality operators: key checks, column discovery, time coverage."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_primary_key(df: DataFrame, candidates: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Rows that break the key: the first candidate column present must be unique and non-null.

    Returns one row per offending key value (per ``group_by`` group): the key
    column's name, the value (null for missing keys), how many rows carry it and
    the kind of violation. An empty result means the key holds.
    """
    key = next((c for c in candidates if c in df.columns), None)
    if key is None:
        raise ValueError(f"none of the key candidates {list(candidates)} is a column")
    counted = df.groupBy(*group_by, F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counted.filter(F.col("key_value").isNull() | (F.col("n_rows") > 1))
    return bad.select(
        *group_by,
        F.lit(key).alias("key_column"),
        F.col("key_value").cast("string").alias("key_value"),
        "n_rows",
        F.when(F.col("key_value").isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("violation"),
    )


# Name prefixes that suggest a geographic column ("lat", "laen"/"län" for
# Breiten-/Längengrad, "geo", "land", "country"), first letter in either case.
GEO_PREFIXES = ("lat", "laen", "län", "geo", "land", "country")


def geo_name_pattern(prefixes: Sequence[str] = GEO_PREFIXES) -> str:
    alternatives = [f"[{p[0].lower()}{p[0].upper()}]{re.escape(p[1:])}" for p in prefixes]
    return "^(" + "|".join(alternatives) + ")"


def schema_listing(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, data_type) for every top-level column of every table."""
    rows = [(t, f.name, f.dataType.simpleString()) for t, df in tables.items() for f in df.schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def find_columns(spark: SparkSession, tables: Mapping[str, DataFrame], prefixes: Sequence[str] = GEO_PREFIXES) -> DataFrame:
    """Columns whose names start with one of ``prefixes`` (first letter either case)."""
    return schema_listing(spark, tables).filter(F.col("column_name").rlike(geo_name_pattern(prefixes)))


TIME_TYPES = (T.TimestampType, T.TimestampNTZType)


def temporal_coverage(tables: Mapping[str, DataFrame], dataset: str) -> DataFrame | None:
    """Min and max of every timestamp column of every table, plus an ``OVERALL`` row.

    One aggregation per table reads only its time columns; the per-table
    results (a handful of rows) are unioned and the overall row is computed
    from them. Zoned values are given as UTC wall-clock time.
    """
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, TIME_TYPES)]
        if not cols:
            continue
        stats = df.agg(
            *[F.min(F.col(f"`{c}`").cast("timestamp_ntz")).alias(f"min_{i}") for i, c in enumerate(cols)],
            *[F.max(F.col(f"`{c}`").cast("timestamp_ntz")).alias(f"max_{i}") for i, c in enumerate(cols)],
        )
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"min_{i}").alias("min_value"), F.col(f"max_{i}").alias("max_value"))
                for i, c in enumerate(cols)
            ]
        )
        parts.append(stats.select(F.lit(name).alias("table_name"), F.inline(entries)))
    if not parts:
        return None
    per_column = parts[0]
    for p in parts[1:]:
        per_column = per_column.unionByName(p)
    per_column = per_column.filter(F.col("min_value").isNotNull())
    overall = per_column.agg(
        F.lit("OVERALL").alias("table_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ).filter(F.col("min_value").isNotNull())
    return per_column.unionByName(overall).select(F.lit(dataset).alias("dataset"), "table_name", "column_name", "min_value", "max_value")
