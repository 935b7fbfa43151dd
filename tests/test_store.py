"""Table store behaviour: snapshots, idempotent merges, schema evolution, partition pruning."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wattframe.plans import meters
from wattframe.sinks.tables import TableStore, union_by_name


def test_merge_is_idempotent_and_keeps_winner(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    order = [F.col("v").desc()]
    first = spark.createDataFrame([("a", 1), ("b", 5)], "k string, v int")
    store.merge(first, "t", ["k"], order)
    store.merge(first, "t", ["k"], order)
    assert sorted(map(tuple, store.read("t").collect())) == [("a", 1), ("b", 5)]
    store.merge(spark.createDataFrame([("a", 3), ("b", 2)], "k string, v int"), "t", ["k"], order)
    assert sorted(map(tuple, store.read("t").collect())) == [("a", 3), ("b", 5)]
    assert store.versions("t") == [1, 2, 3]


def test_append_evolves_schema(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.append(spark.createDataFrame([(1, "x")], "id int, a string"), "t")
    store.append(spark.createDataFrame([(2, "y", 1.5)], "id int, a string, b double"), "t")
    rows = sorted(map(tuple, store.read("t").select("id", "a", "b").collect()))
    assert rows == [(1, "x", None), (2, "y", 1.5)]
    # A retyped column (int to double) rewrites the table once with the wider type.
    store.append(spark.createDataFrame([(3.5, "z")], "id double, a string"), "t")
    out = store.read("t")
    assert dict(out.dtypes)["id"] == "double"
    assert out.count() == 3


def test_union_refuses_nested_to_text(spark):
    a = spark.createDataFrame([([1.0],)], "g array<double>")
    b = spark.createDataFrame([("s",)], "g string")
    with pytest.raises(TypeError):
        union_by_name([a, b])


def test_load_once(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1,)], "x int")

    assert store.load_once(build, "snap") is True
    assert store.load_once(build, "snap") is False
    assert store.load_once(build, "snap", recreate=True) is True
    assert len(calls) == 2


def test_repeated_smart_meter_load_changes_nothing(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    once = sorted(map(tuple, meters.load_smart_meters(spark, sf001, store).collect()))
    twice = sorted(map(tuple, meters.load_smart_meters(spark, sf001, store).collect()))
    assert once == twice


def test_month_layout_prunes_partitions(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    meters.write_consumption_by_month(spark, sf001, store)
    df = meters.read_months(store, "consumption_by_month", "2024-03-05 00:00:00", "2024-04-10 00:00:00")
    opened = {path.split("/month=")[1].split("/")[0] for path in df.inputFiles()}
    assert opened == {"2024-03-01", "2024-04-01"} and len(store.read("consumption_by_month").select("month").distinct().collect()) > 2
    months = {r.month for r in df.select("month").distinct().collect()}
    assert months <= {dt.date(2024, 3, 1), dt.date(2024, 4, 1)}
    direct = meters.consumption(spark, sf001).filter(
        (F.col("ts") >= F.lit("2024-03-05 00:00:00").cast("timestamp_ntz")) & (F.col("ts") <= F.lit("2024-04-10 00:00:00").cast("timestamp_ntz"))
    )
    assert df.count() == direct.count()


def test_time_range_opens_only_partitions_that_hold_it(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    times = ["2024-01-05 00:00:00", "2024-01-31 12:00:00", "2024-02-01 00:00:00", "2024-03-09 08:30:00.5", None]
    rows = spark.createDataFrame([(t, str(t)[:7]) for t in times], "ts string, part string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    store.replace(rows, "t", partition_by=["part"], time_bounds="ts")
    for first, last, parts in [
        ("2024-01-31 12:00:00", "2024-02-01 00:00:00", ["2024-01", "2024-02"]),
        ("2024-01-31 12:00:01", "2024-01-31 23:00:00", []),
        ("2024-03-09 08:30:00.5", "2025-01-01 00:00:00", ["2024-03"]),
    ]:
        found = store.read("t", between=("ts", first, last))
        assert sorted({path.split("/part=")[1].split("/")[0] for path in found.inputFiles()}) == parts
        assert found.count() == len(parts)
    with pytest.raises(ValueError, match="time bounds"):
        store.append(rows, "t", partition_by=["part"])


def test_month_layout_sorted_within_files(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    stored = meters.write_consumption_by_month(spark, sf001, store)
    rows = stored.withColumn("_file", F.input_file_name()).select("_file", "meter_id", "ts").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r._file, []).append((r.meter_id, r.ts))
    assert all(v == sorted(v) for v in by_file.values())


def test_partitioned_merge_rewrites_only_touched_months(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    order = [F.col("v").desc()]
    schema = "k string, month date, v int"
    first = spark.createDataFrame(
        [("a", dt.date(2024, 1, 1), 1), ("b", dt.date(2024, 2, 1), 1), ("c", dt.date(2024, 3, 1), 1)], schema
    )
    store.merge(first, "t", ["k"], order, partition_by=["month"])
    before = store._manifest(store.current_path("t"))["partitions"]
    second = spark.createDataFrame([("b", dt.date(2024, 2, 1), 7), ("d", dt.date(2024, 2, 1), 2)], schema)
    store.merge(second, "t", ["k"], order, partition_by=["month"])
    after = store._manifest(store.current_path("t"))["partitions"]
    assert after["2024-01-01"] == before["2024-01-01"] and after["2024-03-01"] == before["2024-03-01"]
    assert after["2024-02-01"] != before["2024-02-01"]
    assert sorted(map(tuple, store.read("t").select("k", "v").collect())) == [("a", 1), ("b", 7), ("c", 1), ("d", 2)]
    feb = store.read("t", partitions=[dt.date(2024, 2, 1)])
    assert sorted(r.k for r in feb.collect()) == ["b", "d"]
    store.merge(second, "t", ["k"], order, partition_by=["month"])
    assert sorted(map(tuple, store.read("t").select("k", "v").collect())) == [("a", 1), ("b", 7), ("c", 1), ("d", 2)]


def test_gas_tables_are_routed_partitions(spark, sf001, scratch_dir):
    from wattframe.plans import gas

    store = TableStore(spark, scratch_dir)
    everything = gas.load_gas_transparency(spark, sf001, store)
    total = everything.count()
    parts = {t: store.read(t).select(*gas.FLOW_COLUMNS) for t in gas.INDICATOR_TABLES.values()}
    assert sum(df.count() for df in parts.values()) == total
    for indicator, table in gas.INDICATOR_TABLES.items():
        assert {r.indicator for r in parts[table].select("indicator").distinct().collect()} == {indicator}
    assert gas.load_gas_transparency(spark, sf001, store).count() == total


def test_partitioned_merge_converts_a_plain_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    schema = "k string, month date, v int"
    store.replace(spark.createDataFrame([("a", dt.date(2024, 1, 1), 1)], schema), "t")
    batch = spark.createDataFrame([("b", dt.date(2024, 2, 1), 2)], schema)
    store.merge(batch, "t", ["k"], [F.col("v").desc()], partition_by=["month"])
    assert sorted(map(tuple, store.read("t").select("k", "v").collect())) == [("a", 1), ("b", 2)]
    assert store.partition_values("t") == ["2024-01-01", "2024-02-01"]


def test_append_ignores_nullability_differences(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    nested = "id int, g array<struct<x:double,y:double>>"
    store.append(spark.createDataFrame([(1, [(1.0, 2.0)])], nested), "t")
    again = spark.createDataFrame([(2, [(3.0, 4.0)])], nested).select("id", F.transform("g", lambda v: v).alias("g"))
    store.append(again, "t")
    assert store.read("t").count() == 2 and store.versions("t") == [1]


def test_month_folders_are_globally_ordered(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    meters.write_consumption_by_month(spark, sf001, store)
    snapshot = store.current_path("consumption_by_month")
    for folder in glob.glob(f"{snapshot}/month=*"):
        keys = []
        for part in sorted(f for f in os.listdir(folder) if f.endswith(".parquet")):
            t = pq.read_table(os.path.join(folder, part), columns=["meter_id", "ts"])
            keys.extend(zip(t.column("meter_id").to_pylist(), t.column("ts").to_pylist()))
        assert keys == sorted(keys), folder
