"""Streaming jobs over landed smart-meter files.

``ingest_meter_stream`` keeps table ``consumption`` equal to the batch load of
everything landed so far. ``hourly_load_stream`` additionally keeps the hourly
mean power per tariff current: a watermarked streaming aggregation emits each
hour once the watermark (one hour behind the latest reading) has passed it, and
the authoritative table ``hourly_load`` is refreshed for every hour a
micro-batch touches, recomputed from the merged consumption rows, so late rows
and corrections are folded in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.plans.meters import (
    CONSUMPTION_COLUMNS,
    CONSUMPTION_SQL,
    CONSUMPTION_LAYOUT,
    MONTHLY_KEYS,
    parse_readings,
    winner_order,
    with_month,
)
from wattframe.sinks.tables import TableStore
from wattframe.streaming.ingest import file_stream, merge_stream

READING_SCHEMA = "meter_id string, tariff string, ts timestamp_ntz, kwh string, file_name string, received_at timestamp"
HOURLY_COLUMNS = ("tariff", "hour", "average_power", "n_readings")


def ingest_meter_stream(
    spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge landed reading files into ``consumption`` as they arrive; returns the table."""
    stream = file_stream(spark, landing_dir, READING_SCHEMA, max_files_per_trigger)
    merge_stream(
        stream, store, "consumption", MONTHLY_KEYS, winner_order(), checkpoint,
        prepare=lambda df: with_month(parse_readings(df)), **CONSUMPTION_LAYOUT,
    )
    return store.read("consumption").select(*CONSUMPTION_COLUMNS)


def hourly_from(consumption: DataFrame) -> DataFrame:
    return consumption.groupBy("tariff", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour")).agg(
        F.avg("power").alias("average_power"), F.count(F.lit(1)).alias("n_readings")
    )


def refresh_hours(store: TableStore, batch: DataFrame) -> None:
    """Recompute the hours a batch touched from ``consumption`` and swap them into ``hourly_load``.

    Only the consumption months the batch touched are read. Their readings are summed up
    before hours are compared, so that no shuffle moves single readings.
    """
    touched = batch.select("month", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour")).distinct().persist()
    months = [r[0] for r in touched.select("month").distinct().collect()]
    hours = touched.select("hour")
    fresh = hourly_from(store.read("consumption", partitions=months)).join(hours, "hour", "left_semi")
    if store.exists("hourly_load"):
        kept = store.read("hourly_load").join(hours, "hour", "left_anti")
        fresh = kept.select(*HOURLY_COLUMNS).unionByName(fresh.select(*HOURLY_COLUMNS))
    store.replace(fresh.select(*HOURLY_COLUMNS), "hourly_load")
    touched.unpersist()


def emitted_hours_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Watermarked hourly aggregation: an hour is appended once the watermark passes it.

    This is the low-latency feed; it sees raw arrivals, so hours later
    corrected are fixed in ``hourly_load``.
    """
    stream = file_stream(spark, landing_dir, READING_SCHEMA, max_files_per_trigger)
    readings = parse_readings(stream).withColumn("event_time", F.col("ts").cast("timestamp"))
    hourly = (
        readings.withWatermark("event_time", "1 hour")
        .groupBy(F.window("event_time", "1 hour"), "tariff")
        .agg(F.avg("power").alias("average_power"), F.count(F.lit(1)).alias("n_readings"))
        .select("tariff", F.col("window.start").cast("timestamp_ntz").alias("hour"), "average_power", "n_readings")
    )
    query = (
        hourly.writeStream.outputMode("append").format("parquet").option("path", sink_dir)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def hourly_load_stream(
    spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run both streams over the landed files and return the authoritative ``hourly_load`` table."""
    emitted_hours_stream(
        spark, landing_dir, f"{store.root}/hourly_emitted", f"{checkpoint_root}/emitted", max_files_per_trigger
    )
    stream = file_stream(spark, landing_dir, READING_SCHEMA, max_files_per_trigger)
    merge_stream(
        stream, store, "consumption", MONTHLY_KEYS, winner_order(), f"{checkpoint_root}/merge",
        prepare=lambda df: with_month(parse_readings(df)), after_merge=lambda rows, _: refresh_hours(store, rows),
        **CONSUMPTION_LAYOUT,
    )
    return store.read("hourly_load").select(*HOURLY_COLUMNS)


# ----------------------------------------------------------------- reference SQL (DuckDB)
# What the hourly stream converges to once every file has arrived: the batch
# aggregate over all consumption rows.
HOURLY_LOAD_BY_TARIFF_SQL = f"""
WITH consumption AS ({CONSUMPTION_SQL})
SELECT tariff, date_trunc('hour', ts) AS hour, avg(power) AS average_power, count(*) AS n_readings
FROM consumption GROUP BY 1, 2
"""
