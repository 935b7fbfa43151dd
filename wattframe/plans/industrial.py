"""Industrial load profiles: one wide text line per profile, unfolded to quarter hours.

A line holds a profile id and 35,136 tab-separated values (a leap year at 15
minutes). Lines are split and exploded in place, so the 35,136 columns are
never built as a schema. Step N is N × 15 elapsed minutes after Berlin
2016-01-01 00:00, i.e. 2015-12-31 23:00 UTC plus N quarter hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.numbers import parse_number
from wattframe.functions.times import local_to_utc
from wattframe.session import dataset_store_root, read_table
from wattframe.sinks.tables import TableStore, keep_best

PROFILE_START_LOCAL = "2016-01-01 00:00:00"
STEP_MINUTES = 15


def melt_timesteps(lines: DataFrame, start_local: str = PROFILE_START_LOCAL, zone: str = "Europe/Berlin",
                   step_minutes: int = STEP_MINUTES) -> DataFrame:
    """(id, timestamp UTC, value) for every value field of every data line.

    Lines of one profile id are reduced to one (greatest file, then line) before
    the explode, which is cheap: it shuffles lines, not values.
    """
    data = lines.filter(F.col("line_no") > 0).withColumn("_fields", F.split("line", "\t"))
    data = data.withColumn("id", F.col("_fields")[0].try_cast("long"))
    data = keep_best(data, ["id"], [F.col("file_name").desc(), F.col("line_no").desc()])
    n_values = F.size("_fields") - 2  # field 0 is the id, the last field is empty
    values = F.slice("_fields", 2, n_values)
    start = local_to_utc(F.lit(start_local).cast("timestamp_ntz"), zone)
    exploded = data.select("id", start.alias("_start"), F.posexplode(values).alias("step", "raw"))
    return exploded.select(
        "id",
        F.timestamp_add("MINUTE", F.col("step") * step_minutes, F.col("_start")).alias("timestamp"),
        parse_number("raw").alias("value"),
    )


def industrial_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    return melt_timesteps(read_table(spark, source_dir, "load_profiles"))


def load_industrial_loads(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write table ``load`` partitioned by month of the timestamp, rows ordered by id and time."""
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, "industrial"))
    rows = industrial_loads(spark, source_dir).withColumn("month", F.trunc(F.col("timestamp").cast("date"), "month"))
    store.replace(rows, "load", partition_by=["month"], sort_within=["id", "timestamp"], cluster_by=["id"])
    return store.read("load").select("id", "timestamp", "value")
