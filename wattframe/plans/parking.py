"""Car-park occupancy: free spaces per car park over time, as on the parking dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.times import time_bucket
from wattframe.session import read_table

SNAPSHOT = "last_updated string, lots array<struct<id: string, free: double, total: double, state: string>>"


def occupancy(texts: DataFrame) -> DataFrame:
    """One row per car park and snapshot time: (time, name, free, total, state).

    A snapshot that was fetched again, or one that still carried an older time, gives the
    same key twice; the one fetched last counts.
    """
    shot = F.from_json("body", SNAPSHOT)
    shots = texts.filter(F.col("path").startswith("parking/")).select("path", "fetched_at", shot.alias("shot"))
    lots = shots.select((F.col("shot.last_updated").try_cast("timestamp")).alias("time"), "path", "fetched_at", F.explode("shot.lots").alias("lot"))
    newest = F.max_by(F.struct("lot.free", "lot.total", "lot.state"), F.struct("fetched_at", "path")).alias("lot")
    return lots.filter("time IS NOT NULL").groupBy("time", F.col("lot.id").alias("name")).agg(newest).select("time", "name", "lot.*")


def free_parking(spark: SparkSession, source_dir: str, prefix: str = "", width: str = "1 hour") -> DataFrame:
    """Mean free spaces per car park whose name starts with ``prefix``, per time bucket in UTC."""
    rows = occupancy(read_table(spark, source_dir, "provider_texts")).filter(F.col("name").startswith(prefix))
    return rows.groupBy(time_bucket("time", width, zoned=True).alias("time"), F.col("name").alias("metric")).agg(F.avg("free").alias("free"))
