"""Exports of query results for clients: CSV with a header and JSON records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def export_result(df: DataFrame, target_dir: str, formats: Sequence[str] = ("csv", "json")) -> dict[str, str]:
    """Write ``df`` under ``target_dir`` once per format; returns the folder of each.

    Times are written as ``yyyy-MM-dd HH:mm:ss``. Nulls are empty CSV fields and
    missing JSON fields. The target must be a new folder: an existing export is
    never overwritten.
    """
    paths = {}
    for fmt in formats:
        path = f"{target_dir.rstrip('/')}/{fmt}"
        writer = (
            df.write.mode("errorifexists")
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        )
        if fmt == "csv":
            writer.option("header", "true").option("nullValue", "").option("emptyValue", "").csv(path)
        elif fmt == "json":
            writer.option("ignoreNullFields", "true").json(path)
        else:
            raise ValueError(f"unknown export format {fmt!r}")
        paths[fmt] = path
    return paths
