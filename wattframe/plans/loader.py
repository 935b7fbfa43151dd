"""Generic dataset loading from a spec of DataFrame transforms.

A dataset supplies a snapshot transform (tables loaded once, reloaded only when
missing, empty or forced), a temporal transform (tables merged incrementally by
key, partitioned by month of their time column) or both. ``load_dataset``
applies them and writes the resulting tables; any loader in this package can be
expressed this way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.session import dataset_store_root
from wattframe.sinks.tables import TableStore

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class TemporalTable:
    """How a temporal table is merged: its key, time column and winner order."""

    keys: tuple[str, ...]
    time: str
    order: Callable[[], list[Column]] = lambda: []


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    snapshot: Callable[[SparkSession, str], Tables] | None = None
    temporal: Callable[[SparkSession, str], Tables] | None = None
    temporal_tables: Mapping[str, TemporalTable] = field(default_factory=dict)


def load_dataset(spark: SparkSession, spec: DatasetSpec, source_dir: str, store: TableStore | None = None,
                 recreate: bool = False) -> DataFrame:
    """Write the spec's tables; returns (dataset, table, mode, rows) read back from the store."""
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, spec.name))
    written = []
    if spec.snapshot is not None:
        tables = None
        for name in _snapshot_names(spark, spec, source_dir):
            if recreate or store.is_empty(name):
                tables = tables or spec.snapshot(spark, source_dir)
                store.replace(tables[name], name)
            written.append((name, "snapshot"))
    if spec.temporal is not None:
        for name, df in spec.temporal(spark, source_dir).items():
            how = spec.temporal_tables[name]
            staged = df.withColumn("month", F.trunc(F.col(how.time).cast("date"), "month"))
            order = how.order() or [F.col(c).desc_nulls_last() for c in df.columns if c not in how.keys]
            store.merge(staged, name, how.keys, order, partition_by=["month"], sort_within=[how.time])
            written.append((name, "temporal"))
    counts = [(spec.name, name, mode, store.read(name).count()) for name, mode in written]
    return spark.createDataFrame(counts, "dataset string, table_name string, mode string, rows bigint")


def _snapshot_names(spark: SparkSession, spec: DatasetSpec, source_dir: str) -> list[str]:
    # The transform is lazy: building it only plans the DataFrames, so its table
    # names can be listed without running anything.
    return list(spec.snapshot(spark, source_dir))
