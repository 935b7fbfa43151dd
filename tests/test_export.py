"""Exports for clients: CSV with a header and JSON records, times as yyyy-MM-dd HH:mm:ss."""

from __future__ import annotations

import datetime as dt
import glob
import json

from wattframe.sinks.export import export_result


def test_csv_and_json_formats(spark, scratch_dir):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 5), 0.25), (dt.datetime(2024, 1, 1, 6), None)],
        "hourly_timestamp timestamp_ntz, average_power double",
    ).coalesce(1)
    paths = export_result(df, f"{scratch_dir}/out")
    csv_lines = open(glob.glob(f"{paths['csv']}/part-*.csv")[0]).read().splitlines()
    assert csv_lines == ["hourly_timestamp,average_power", "2024-01-01 05:00:00,0.25", "2024-01-01 06:00:00,"]
    records = [json.loads(x) for x in open(glob.glob(f"{paths['json']}/part-*.json")[0]).read().splitlines()]
    assert records == [
        {"hourly_timestamp": "2024-01-01 05:00:00", "average_power": 0.25},
        {"hourly_timestamp": "2024-01-01 06:00:00"},
    ]


def test_export_never_overwrites(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "x int")
    export_result(df, f"{scratch_dir}/once", formats=("csv",))
    try:
        export_result(df, f"{scratch_dir}/once", formats=("csv",))
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "path_already_exists" in str(exc).lower()
    else:
        raise AssertionError("a second export into the same folder must fail")
