"""Smart-meter data: cleaning landed half-hourly readings and the queries on them.

Raw rows come one per line of a landed daily file: repeated lines, corrections
in later files, late files, dirty tariffs and kWh text. ``consumption`` keeps one
reading per (meter, time): the one from the latest landing, ties broken by file
name and then by the larger value. Everything downstream reads that view.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.numbers import parse_number
from wattframe.operators.aggregate import select_aggregate
from wattframe.operators.series import previous_row
from wattframe.session import dataset_store_root, read_table
from wattframe.sinks.tables import TableStore, keep_best

CONSUMPTION_KEYS = ("meter_id", "ts")
CONSUMPTION_COLUMNS = ("meter_id", "ts", "tariff", "power", "file_name", "received_at")


def normalize_tariff(c: Column) -> Column:
    """Trimmed tariff; 'std' and 'tou' in any case become 'Std' and 'ToU'."""
    t = F.trim(c)
    return F.when(F.lower(t) == "std", F.lit("Std")).when(F.lower(t) == "tou", F.lit("ToU")).otherwise(t)


def parse_readings(raw: DataFrame) -> DataFrame:
    """Typed reading rows: normalised tariff and kWh text parsed to ``power``."""
    return raw.select(
        "meter_id",
        "ts",
        normalize_tariff(F.col("tariff")).alias("tariff"),
        parse_number(F.col("kwh")).alias("power"),
        "file_name",
        "received_at",
    )


def winner_order() -> list[Column]:
    """Rank of the candidate rows of one (meter, time): best first."""
    return [
        F.col("received_at").desc(),
        F.col("file_name").desc(),
        F.col("power").desc_nulls_last(),
        F.col("tariff").desc_nulls_last(),
    ]


# Stored consumption is partitioned by month of ts: a merge rewrites only the
# months its batch touches, and each month's rows are ordered by meter and time.
CONSUMPTION_LAYOUT = {"partition_by": ["month"], "sort_within": ["meter_id", "ts"]}
MONTHLY_KEYS = ("month", *CONSUMPTION_KEYS)  # the same key, in the order of the layout


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("ts", "month"))


def consumption_rows(readings: DataFrame) -> DataFrame:
    """One reading per (meter_id, ts), the winner among its candidates."""
    return keep_best(parse_readings(readings), CONSUMPTION_KEYS, winner_order()).select(*CONSUMPTION_COLUMNS)


def consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    return consumption_rows(read_table(spark, source_dir, "meter_readings"))


# ----------------------------------------------------------------- loading
def load_smart_meters(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the landed readings into table ``consumption`` and return the table.

    The merge keeps the winning row per key, so loading the same files again
    leaves the table unchanged.
    """
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, "meters"))
    readings = read_table(spark, source_dir, "meter_readings")
    store.merge(with_month(parse_readings(readings)), "consumption", MONTHLY_KEYS, winner_order(), n_rows=readings.count(), **CONSUMPTION_LAYOUT)
    return store.read("consumption").select(*CONSUMPTION_COLUMNS)


# ----------------------------------------------------------------- queries
def hourly_load_profile(spark: SparkSession, source_dir: str, year: int = 2024, tariff: str = "Std") -> DataFrame:
    """Hourly mean household power over all meters, for one year and tariff.

    The year is a range on ``ts`` (pushed into the scan); the tariff is tested on
    the winning row of each key, after de-duplication.
    """
    rows = consumption(spark, source_dir).filter(
        (F.col("ts") >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz"))
        & (F.col("ts") < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz"))
    )
    return (
        rows.filter(F.col("tariff") == tariff)
        .groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hourly_timestamp"))
        .agg(F.avg("power").alias("average_power"))
    )


def resample_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each meter on a dense hourly axis from its first to its last hour.

    Hours without readings appear with null mean and a count of 0.
    """
    hourly = (
        consumption(spark, source_dir)
        .groupBy("meter_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"))
        .agg(F.avg("power").alias("mean_power"), F.count(F.lit(1)).alias("n_readings"))
    )
    axis = (
        hourly.groupBy("meter_id")
        .agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .select(F.col("meter_id").alias("_m"), F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("_h"))
    )
    # A null-safe join keeps both sides on the same input subtree, so the
    # de-duplication shuffle is computed once and reused.
    cond = F.col("_m").eqNullSafe(F.col("meter_id")) & F.col("_h").eqNullSafe(F.col("hour"))
    return axis.join(hourly, cond, "left").select(
        F.col("_m").alias("meter_id"),
        F.col("_h").alias("hour"),
        "mean_power",
        F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
    )


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest stored reading of every meter, with its first time and row count.

    One aggregation with partial (map-side) combining, so a meter that sends a
    large share of all rows is summed across tasks, not in one.
    """
    rows = consumption(spark, source_dir)
    latest = F.max_by(F.struct("power", "received_at"), F.col("ts"))
    return rows.groupBy("meter_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("latest_ts"),
        latest.alias("_latest"),
        F.count(F.lit(1)).alias("n_readings"),
    ).select(
        "meter_id",
        "first_ts",
        "latest_ts",
        F.col("_latest.power").alias("power"),
        F.col("_latest.received_at").alias("received_at"),
        "n_readings",
    )


def meter_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys (meter_id, ts) that arrive more than once, and whether their values disagree.

    A key has few distinct values and files, so sets of them are combined before the
    shuffle; distinct counts would copy every reading once per counted column.
    """
    rows = parse_readings(read_table(spark, source_dir, "meter_readings"))
    grouped = rows.groupBy("meter_id", "ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        # Adding 0 makes -0.0 and 0.0 one value.
        (F.size(F.collect_set(F.col("power") + F.lit(0.0))) + F.max(F.col("power").isNull().cast("int"))).alias("n_values"),
        F.size(F.collect_set("file_name")).cast("long").alias("n_files"),
    )
    return grouped.filter("n_rows > 1").select(
        "meter_id",
        "ts",
        "n_rows",
        F.col("n_values").cast("long").alias("n_values"),
        "n_files",
        (F.col("n_values") > 1).alias("conflict"),
    )


def meter_gaps(spark: SparkSession, source_dir: str, step_minutes: int = 30) -> DataFrame:
    """Gaps longer than one interval between consecutive readings of each meter."""
    rows = consumption(spark, source_dir).select("meter_id", "ts")
    paired = previous_row(rows, ["meter_id"], "ts", [])
    step = step_minutes * 60 * 1_000_000
    span = F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("ts"))
    return paired.filter(span > step).select(
        "meter_id",
        F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (F.ceil(span / F.lit(step)) - 1).cast("long").alias("missing_slots"),
    )


def select_meter_aggregate(
    spark: SparkSession,
    source_dir: str,
    start: str = "2024-01-01 00:00:00",
    end: str = "2024-01-31 23:59:59.999999",
) -> DataFrame:
    """Sum of power and row count per meter and tariff within a closed time range."""
    rows = consumption(spark, source_dir)
    return select_aggregate(
        rows,
        group_by=["meter_id", "tariff"],
        aggregates={"total_power": ("sum", "power"), "n_rows": ("count", "*")},
        filters=[("ts", "gte", start), ("ts", "lte", end)],
    )


# ----------------------------------------------------------------- layout and export
MONTH_LAYOUT = {"partition_by": ["month"], "sort_within": ["meter_id", "ts"]}


def write_consumption_by_month(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store consumption partitioned by month, rows ordered by meter then time.

    Returns the stored table read back. The store notes the times of every month, so
    ``store.read`` with a range of ``ts`` opens only the overlapping ones.
    """
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, "meters"))
    rows = consumption(spark, source_dir).withColumn("month", F.trunc("ts", "month"))
    store.replace(rows, "consumption_by_month", time_bounds="ts", **MONTH_LAYOUT)
    return store.read("consumption_by_month").select(*CONSUMPTION_COLUMNS, "month")


def read_months(store: TableStore, table: str, start: str, end: str, time: str = "ts") -> DataFrame:
    """Rows of a time range, both ends included; only the months that overlap it are opened."""
    return store.read(table, between=(time, start, end))


def export_load_profile(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Export the hourly load profile as CSV (with header) and as JSON records.

    Returns the rows read back from the CSV folder.
    """
    from wattframe.sinks.export import export_result

    root = target_dir or f"{dataset_store_root(spark, source_dir, 'exports')}/hourly_load_profile-{uuid.uuid4().hex[:12]}"
    result = hourly_load_profile(spark, source_dir)
    paths = export_result(result, root, formats=("csv", "json"))
    return spark.read.schema("hourly_timestamp timestamp_ntz, average_power double").option("header", "true").option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"
    ).csv(paths["csv"])


# ----------------------------------------------------------------- reference SQL (DuckDB)
# The same results stated in plain SQL over the raw table, used by the tests.
CONSUMPTION_SQL = r"""
WITH parsed AS (
  SELECT meter_id, ts,
    CASE WHEN lower(trim(tariff)) = 'std' THEN 'Std'
         WHEN lower(trim(tariff)) = 'tou' THEN 'ToU'
         ELSE trim(tariff) END AS tariff,
    CASE WHEN regexp_full_match(trim(kwh), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(kwh) AS DOUBLE) END AS power,
    file_name, received_at
  FROM meter_readings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, ts
      ORDER BY received_at DESC, file_name DESC, power DESC NULLS LAST, tariff DESC NULLS LAST) AS rn
  FROM parsed
)
SELECT meter_id, ts, tariff, power, file_name, received_at FROM ranked WHERE rn = 1
"""

HOURLY_LOAD_PROFILE_SQL = f"""
WITH consumption AS ({CONSUMPTION_SQL})
SELECT date_trunc('hour', ts) AS hourly_timestamp, avg(power) AS average_power
FROM consumption
WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01' AND tariff = 'Std'
GROUP BY 1
"""

RESAMPLE_MEAN_SQL = f"""
WITH consumption AS ({CONSUMPTION_SQL}),
hourly AS (
  SELECT meter_id, date_trunc('hour', ts) AS hour, avg(power) AS mean_power, count(*) AS n_readings
  FROM consumption GROUP BY 1, 2
), axis AS (
  SELECT meter_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
  FROM hourly GROUP BY meter_id
)
SELECT a.meter_id, a.hour, h.mean_power, coalesce(h.n_readings, 0) AS n_readings
FROM axis a LEFT JOIN hourly h ON a.meter_id = h.meter_id AND a.hour = h.hour
"""

LATEST_PER_KEY_SQL = f"""
WITH consumption AS ({CONSUMPTION_SQL})
SELECT meter_id, min(ts) AS first_ts, max(ts) AS latest_ts,
       arg_max(power, ts) AS power, arg_max(received_at, ts) AS received_at, count(*) AS n_readings
FROM consumption GROUP BY meter_id
"""

METER_KEY_CONFLICTS_SQL = r"""
WITH parsed AS (
  SELECT meter_id, ts, file_name,
    CASE WHEN regexp_full_match(trim(kwh), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(kwh) AS DOUBLE) END AS power
  FROM meter_readings
)
SELECT meter_id, ts, count(*) AS n_rows,
       count(DISTINCT power) + max(CASE WHEN power IS NULL THEN 1 ELSE 0 END) AS n_values,
       count(DISTINCT file_name) AS n_files,
       count(DISTINCT power) + max(CASE WHEN power IS NULL THEN 1 ELSE 0 END) > 1 AS conflict
FROM parsed GROUP BY meter_id, ts HAVING count(*) > 1
"""

METER_GAPS_SQL = f"""
WITH consumption AS ({CONSUMPTION_SQL}),
paired AS (
  SELECT meter_id, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS gap_start, ts AS gap_end
  FROM consumption
)
SELECT meter_id, gap_start, gap_end,
       CAST(ceil(epoch_us(gap_end - gap_start) / 1800000000.0) - 1 AS BIGINT) AS missing_slots
FROM paired WHERE gap_end - gap_start > INTERVAL 30 MINUTE
"""

SELECT_METER_AGGREGATE_SQL = f"""
WITH consumption AS ({CONSUMPTION_SQL})
SELECT meter_id, tariff, sum(power) AS total_power, count(*) AS n_rows
FROM consumption
WHERE ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts <= TIMESTAMP '2024-01-31 23:59:59.999999'
GROUP BY 1, 2
"""


def meter_daily_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy per meter and day: the sum of its readings' kWh and how many readings it had.

    Partial aggregation before the shuffle keeps a meter that sends a large
    share of all rows from landing in one task with all its rows.
    """
    rows = consumption(spark, source_dir)
    return rows.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.sum("power").alias("energy_kwh"), F.count(F.lit(1)).alias("n_readings"), F.count("power").alias("n_values")
    )


METER_DAILY_ENERGY_SQL = f"""
WITH consumption AS ({CONSUMPTION_SQL})
SELECT meter_id, CAST(ts AS DATE) AS day, sum(power) AS energy_kwh, count(*) AS n_readings, count(power) AS n_values
FROM consumption GROUP BY 1, 2
"""
