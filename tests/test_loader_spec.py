"""The generic spec loader: snapshot tables load once, temporal tables merge by key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wattframe.plans.loader import DatasetSpec, TemporalTable, load_dataset
from wattframe.sinks.tables import TableStore


def test_snapshot_once_and_temporal_merge(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    calls = []

    def snapshot(spark, src):
        calls.append(1)
        return {"dim": spark.createDataFrame([("a", 1)], "k string, v int")}

    def temporal(spark, src):
        return {"facts": spark.createDataFrame(
            [("m", dt.datetime(2024, 1, 1), 1.0), ("m", dt.datetime(2024, 2, 1), 2.0)], "id string, t timestamp_ntz, v double")}

    spec = DatasetSpec(
        name="demo", snapshot=snapshot, temporal=temporal,
        temporal_tables={"facts": TemporalTable(("id", "t"), "t", lambda: [F.col("v").desc()])},
    )
    first = {(r.table_name, r.rows) for r in load_dataset(spark, spec, "unused", store).collect()}
    second = {(r.table_name, r.rows) for r in load_dataset(spark, spec, "unused", store).collect()}
    assert first == second == {("dim", 1), ("facts", 2)}
    assert store.partition_values("facts") == ["2024-01-01", "2024-02-01"]
    load_dataset(spark, spec, "unused", store, recreate=True)
    assert store.versions("dim") == [1, 2]
