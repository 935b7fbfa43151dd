"""Decoded 2-D weather fields to cell rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.operators.joins import broadcast_if_small


def flatten_grid(fields: DataFrame, coords: DataFrame, start: str = "start", field: str = "field",
                 values: str = "values") -> DataFrame:
    """One row per (time, cell) from fields of ``array<array<double>>``.

    ``fields`` holds (start, field index k, values); field k is at start + k
    hours. ``coords`` maps grid positions (i, j) to (latitude, longitude) and is
    joined after a size check. Null (masked) cells are dropped.
    """
    rows = fields.select(
        F.timestamp_add("HOUR", F.col(field), F.col(start)).alias("time"),
        F.posexplode(values).alias("i", "_row"),
    ).select("time", "i", F.posexplode("_row").alias("j", "value")).filter(F.col("value").isNotNull())
    return rows.join(broadcast_if_small(coords), ["i", "j"], "inner").select("time", "latitude", "longitude", "value")
