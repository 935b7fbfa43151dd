"""Dataset catalog: time coverage, likely geographic columns, the metadata entry and dataset copies.

A dataset is a folder of tables. These jobs read only table schemas, file
listings and one min/max aggregate per table; the fact rows never leave the
executors.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.operators.catalog import find_columns, temporal_coverage
from wattframe.session import RAW_TABLES, dataset_store_root, read_table
from wattframe.sinks.tables import TableStore

DATASET = "raw"

# Time column that partitions each raw table when the dataset is copied.
TIME_PARTITION_COLUMNS = {
    "meter_readings": "ts",
    "weather_cells": "time",
    "gas_flows": "periodfrom",
    "auctions": "date",
    "auction_bids": "date",
    "payloads": "requested_at",
    "market_lines": "landed_at",
    "price_quotes": "quote_date",
    "landed_files": "landed_at",
}

METADATA_COLUMNS = (
    "schema_name", "crawl_date", "data_date", "data_source", "license", "description", "contact", "tables", "size",
    "temporal_start", "temporal_end",
)
METADATA_SCHEMA = (
    "schema_name string, crawl_date date, data_date date, data_source string, license string, description string, "
    "contact string, tables int, size bigint, temporal_start timestamp_ntz, temporal_end timestamp_ntz, "
    "concave_hull_geometry array<struct<x:double,y:double>>"
)


def dataset_tables(spark: SparkSession, source_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


def dataset_temporal_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range of every timestamp column of every table, plus the dataset's OVERALL row."""
    return temporal_coverage(dataset_tables(spark, source_dir), DATASET)


def find_geo_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns whose names suggest geographic content, across all tables of the dataset."""
    return find_columns(spark, dataset_tables(spark, source_dir))


def _stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        total += int(hpath.getFileSystem(conf).getContentSummary(hpath).getLength())
    return total


def upsert_by_key(store: TableStore, updates: DataFrame, table: str, keys: list[str], defaults: Mapping[str, object]) -> None:
    """Insert new keys, or update only the supplied columns of existing ones (others kept).

    A full outer join of the stored table with the updates is written as the
    next snapshot. ``defaults`` fill columns of newly inserted rows.
    """
    if not store.exists(table):
        stored = store.spark.createDataFrame([], METADATA_SCHEMA)
    else:
        stored = store.read(table)
    upd = updates.select(*[F.col(c).alias(f"_u_{c}") for c in updates.columns])
    on = F.lit(True)
    for k in keys:
        on = on & (F.col(k) == F.col(f"_u_{k}"))
    joined = stored.join(upd, on, "full_outer")
    out = []
    for field in stored.schema.fields:
        c = field.name
        if c in updates.columns:
            out.append(F.coalesce(F.col(f"_u_{c}"), F.col(c)).cast(field.dataType).alias(c) if c in keys
                       else F.when(F.col(f"_u_{keys[0]}").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).cast(field.dataType).alias(c))
        elif c in defaults:
            out.append(F.when(F.col(keys[0]).isNull(), F.lit(defaults[c])).otherwise(F.col(c)).cast(field.dataType).alias(c))
        else:
            out.append(F.col(c))
    store.replace(joined.select(*out), table)


def refresh_catalog(
    spark: SparkSession,
    source_dir: str,
    data_source: str = "synthetic energy tables",
    license: str = "CC-BY-4.0",
    description: str = "Raw energy data as the loading jobs receive it",
    run_date: dt.date | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Upsert the dataset's catalog row: provenance, table count, stored bytes and time coverage.

    The existing row keeps the columns not refreshed here (its hull among them);
    running twice leaves one row.
    """
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, "catalog"))
    run_date = run_date or dt.date.today()
    tables = dataset_tables(spark, source_dir)
    size = _stored_bytes(spark, [f"{source_dir.rstrip('/')}/{n}.parquet" for n in tables])
    coverage = temporal_coverage(tables, DATASET).filter(F.col("table_name") == "OVERALL")
    updates = coverage.select(
        F.lit(DATASET).alias("schema_name"),
        F.lit(run_date).alias("crawl_date"),
        F.lit(data_source).alias("data_source"),
        F.lit(license).alias("license"),
        F.lit(description).alias("description"),
        F.lit(len(tables)).cast("int").alias("tables"),
        F.lit(size).cast("long").alias("size"),
        F.col("min_value").alias("temporal_start"),
        F.col("max_value").alias("temporal_end"),
    )
    upsert_by_key(store, updates, "metadata", ["schema_name"], {"data_date": run_date, "contact": None})
    return store.read("metadata").filter(F.col("schema_name") == DATASET).select(*METADATA_COLUMNS)


def write_time_partitioned(store: TableStore, df: DataFrame, table: str, time: str | None) -> str:
    """Lay a table out by month of its time column (unpartitioned when it has none)."""
    if time is None:
        return store.replace(df, table)
    staged = df.withColumn("month", F.trunc(F.col(time).cast("date"), "month"))
    return store.replace(staged, table, partition_by=["month"], sort_within=[time])


def copy_dataset(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Copy every table, keeping its time partitioning, and compare row counts read back.

    Each copy goes to a fresh folder; the counts are two aggregate jobs per
    table, and only those numbers reach the driver.
    """
    target_root = target_root or f"{dataset_store_root(spark, source_dir, 'copies')}/{uuid.uuid4().hex[:12]}"
    store = TableStore(spark, target_root)
    results = []
    for name, df in dataset_tables(spark, source_dir).items():
        time = TIME_PARTITION_COLUMNS.get(name)
        write_time_partitioned(store, df, name, time)
        copied = store.read(name)
        if time is not None:
            copied = copied.drop("month")
        results.append((name, df.count(), copied.count()))
    out = spark.createDataFrame(results, "table_name string, rows bigint, copied_rows bigint")
    return out.withColumn("matches", F.col("rows") == F.col("copied_rows"))
