"""Gas transmission data: hourly flows, allocations and firm capacities per point.

Records arrive in versions (provisional, then confirmed) and some are repeated.
``flow_rows`` keeps the newest version of every (indicator, operator, point,
direction, hour); the loader routes them to one table per indicator and the
dashboard queries aggregate them per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.times import time_bucket, width_micros
from wattframe.session import dataset_store_root, read_table
from wattframe.sinks.tables import TableStore, keep_best

FLOW_COLUMNS = (
    "indicator", "periodfrom", "periodto", "operatorkey", "operatorlabel", "pointkey", "pointlabel",
    "directionkey", "value", "unit", "flowstatus", "lastupdatedatetime",
)
FLOW_KEYS = ("indicator", "operatorkey", "pointkey", "directionkey", "periodfrom")

# Indicator name -> table it is stored in.
INDICATOR_TABLES = {
    "Physical Flow": "physical_flow",
    "Allocation": "allocation",
    "Firm Technical": "firm_technical",
}

RANGE_START = "2024-01-01 00:00:00"
RANGE_END = "2024-06-30 23:00:00"


def version_order() -> list[Column]:
    """Newest version first; on a tie the larger value, null lowest."""
    return [
        F.col("lastupdatedatetime").desc(),
        F.col("value").desc_nulls_last(),
        F.col("flowstatus").desc(),
        F.col("periodto").desc(),
        F.col("operatorlabel").desc(),
        F.col("pointlabel").desc(),
        F.col("unit").desc(),
    ]


def normalize_flows(raw: DataFrame) -> DataFrame:
    """Lower-case column names and direction keys; other values as given.

    Known columns come first, null where a release lacks them; new ones follow.
    """
    df = raw.toDF(*[c.lower() for c in raw.columns])
    missing = {c: F.lit(None).cast("double" if c == "value" else "string") for c in FLOW_COLUMNS if c not in df.columns}
    df = df.withColumns(missing).withColumn("directionkey", F.lower("directionkey"))
    return df.select(*FLOW_COLUMNS, *(c for c in df.columns if c not in FLOW_COLUMNS))


def flow_rows(spark: SparkSession, source_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Newest version of every flow record.

    With ``columns``, only the key, version and value columns plus those are
    read: ties beyond (version time, value) then yield identical output rows, so
    the narrower projection gives the same answer and a smaller scan.
    """
    rows = normalize_flows(read_table(spark, source_dir, "gas_flows"))
    if columns is None:
        return keep_best(rows, FLOW_KEYS, version_order())
    keep = list(dict.fromkeys([*FLOW_KEYS, "lastupdatedatetime", "value", *columns]))
    order = version_order()[:2] + [F.col(c).desc_nulls_last() for c in keep if c not in (*FLOW_KEYS, "lastupdatedatetime", "value")]
    return keep_best(rows.select(*keep), FLOW_KEYS, order)


def load_gas_transparency(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the records into the physical_flow, allocation and firm_technical tables.

    All three live in one store table ``flows`` partitioned by (table, month of
    ``periodfrom``): the raw records are scanned and de-duplicated once, a load
    rewrites only the (table, month) partitions it brings rows for, and the
    store lists each table by its name, over its own partitions. The version
    rule makes a repeated load change nothing and lets a newer version replace
    the stored one. Records of an indicator without a table go to
    ``other_indicators``. Returns the rows of the three tables.
    """
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, "gas"))
    table = F.create_map(*[F.lit(x) for kv in INDICATOR_TABLES.items() for x in kv])[F.col("indicator")]
    table = F.coalesce(table, F.lit("other_indicators"))
    batch = normalize_flows(read_table(spark, source_dir, "gas_flows")).withColumn(
        "part", F.concat_ws("|", table, F.trunc(F.to_date("periodfrom"), "month").cast("string"))
    )
    store.merge(batch, "flows", FLOW_KEYS, version_order(), partition_by=["part"], sort_within=["operatorkey", "pointkey", "periodfrom"])
    store.publish("flows", "part", lambda part: part.split("|", 1)[0])
    return store.read("flows").filter(F.col("indicator").isin(*INDICATOR_TABLES)).select(*FLOW_COLUMNS)


def _in_range(df: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    lo = F.lit(f"{start}+00:00").cast("timestamp")
    hi = F.lit(f"{end}+00:00").cast("timestamp")
    return df.filter((F.col("periodfrom") >= lo) & (F.col("periodfrom") <= hi))


def gas_entry_flow(spark: SparkSession, source_dir: str, width: str = "1 day") -> DataFrame:
    """Entry flow into German operators as mean hourly power per bucket."""
    rows = _in_range(flow_rows(spark, source_dir, ())).filter(
        (F.col("indicator") == "Physical Flow")
        & F.col("operatorkey").startswith("DE")
        & (F.col("directionkey") == "entry")
    )
    per_hour = width_micros(width) / (3600 * 1_000_000)
    return rows.groupBy(time_bucket("periodfrom", width, zoned=True).alias("time")).agg(
        (F.sum("value") / F.lit(per_hour)).alias("flow")
    )


def firm_capacity(spark: SparkSession, source_dir: str, width: str = "1 day") -> DataFrame:
    """Firm technical capacity summed per operator label and bucket."""
    rows = _in_range(flow_rows(spark, source_dir, ("operatorlabel",))).filter(F.col("indicator") == "Firm Technical")
    return rows.groupBy(
        time_bucket("periodfrom", width, zoned=True).alias("time"), F.col("operatorlabel").alias("metric")
    ).agg(F.sum("value").alias("firm_capacity"))


def point_flow_vs_allocation(spark: SparkSession, source_dir: str, width: str = "1 day") -> DataFrame:
    """Physical flow (sum) against allocation (mean) per point label, direction and bucket.

    One aggregation computes both statistics per indicator; each output row
    takes the one its indicator calls for.
    """
    rows = _in_range(flow_rows(spark, source_dir, ("pointlabel",))).filter(F.col("indicator").isin("Physical Flow", "Allocation"))
    grouped = rows.groupBy(
        "pointlabel", time_bucket("periodfrom", width, zoned=True).alias("time"), "indicator", "directionkey"
    ).agg(F.sum("value").alias("total"), F.avg("value").alias("mean"))
    physical = F.col("indicator") == "Physical Flow"
    return grouped.select(
        "pointlabel",
        "time",
        F.concat(F.when(physical, F.lit("phys_")).otherwise(F.lit("alloc_")), F.col("directionkey")).alias("metric"),
        F.when(physical, F.col("total")).otherwise(F.col("mean")).alias("value"),
    )


def operator_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw hourly flow and allocation rows of every operator, ordered by operator and time."""
    rows = _in_range(flow_rows(spark, source_dir, ())).filter(F.col("indicator").isin("Physical Flow", "Allocation"))
    return rows.select(
        "operatorkey",
        F.col("periodfrom").alias("time"),
        F.when(F.col("indicator") == "Physical Flow", F.lit("Physical")).otherwise(F.lit("Allocation")).alias("series"),
        "pointkey",
        "directionkey",
        "value",
    ).orderBy("operatorkey", "time", "series", "pointkey", "directionkey")


def network_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct operator, point and direction combinations with their indicators and time span."""
    return flow_rows(spark, source_dir).groupBy(
        "operatorkey", "operatorlabel", "pointkey", "pointlabel", "directionkey"
    ).agg(
        F.sort_array(F.collect_set("indicator")).alias("indicators"),
        F.min("periodfrom").alias("first_period"),
        F.max("periodfrom").alias("last_period"),
    )


def operator_daily_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily entry, exit and net physical flow per operator (UTC days)."""
    rows = flow_rows(spark, source_dir, ()).filter(F.col("indicator") == "Physical Flow")
    value = F.col("value")
    grouped = rows.groupBy("operatorkey", F.to_date("periodfrom").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("directionkey") == "entry", value)), F.lit(0.0)).alias("entry_kwh"),
        F.coalesce(F.sum(F.when(F.col("directionkey") == "exit", value)), F.lit(0.0)).alias("exit_kwh"),
        F.count_distinct("periodfrom").alias("n_hours"),
    )
    return grouped.select(
        "operatorkey", "day", "entry_kwh", "exit_kwh", (F.col("entry_kwh") - F.col("exit_kwh")).alias("net_kwh"), "n_hours"
    )


# ----------------------------------------------------------------- reference SQL (DuckDB)
FLOW_ROWS_SQL = """
WITH normalized AS (
  SELECT indicator, periodfrom, periodto, operatorkey, operatorlabel, pointkey, pointlabel,
         lower(directionkey) AS directionkey, value, unit, flowstatus, lastupdatedatetime
  FROM gas_flows
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY indicator, operatorkey, pointkey, directionkey, periodfrom
      ORDER BY lastupdatedatetime DESC, value DESC NULLS LAST, flowstatus DESC, periodto DESC,
               operatorlabel DESC, pointlabel DESC, unit DESC) AS rn
  FROM normalized
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

_RANGE = "periodfrom BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-06-30 23:00:00+00'"
_DAY = "TIMESTAMPTZ '2000-01-03 00:00:00+00' + to_days(CAST(floor(epoch(periodfrom - TIMESTAMPTZ '2000-01-03 00:00:00+00') / 86400) AS INTEGER))"

GAS_ENTRY_FLOW_SQL = f"""
WITH flows AS ({FLOW_ROWS_SQL})
SELECT {_DAY} AS time, sum(value) / 24 AS flow
FROM flows
WHERE indicator = 'Physical Flow' AND operatorkey LIKE 'DE%' AND directionkey = 'entry' AND {_RANGE}
GROUP BY 1
"""

FIRM_CAPACITY_SQL = f"""
WITH flows AS ({FLOW_ROWS_SQL})
SELECT {_DAY} AS time, operatorlabel AS metric, sum(value) AS firm_capacity
FROM flows WHERE indicator = 'Firm Technical' AND {_RANGE}
GROUP BY 1, 2
"""

POINT_FLOW_VS_ALLOCATION_SQL = f"""
WITH flows AS ({FLOW_ROWS_SQL})
SELECT pointlabel, {_DAY} AS time, 'phys_' || directionkey AS metric, sum(value) AS value
FROM flows WHERE indicator = 'Physical Flow' AND {_RANGE} GROUP BY 1, 2, 3
UNION ALL
SELECT pointlabel, {_DAY} AS time, 'alloc_' || directionkey AS metric, avg(value) AS value
FROM flows WHERE indicator = 'Allocation' AND {_RANGE} GROUP BY 1, 2, 3
"""

OPERATOR_SERIES_SQL = f"""
WITH flows AS ({FLOW_ROWS_SQL})
SELECT operatorkey, periodfrom AS time,
       CASE WHEN indicator = 'Physical Flow' THEN 'Physical' ELSE 'Allocation' END AS series,
       pointkey, directionkey, value
FROM flows WHERE indicator IN ('Physical Flow', 'Allocation') AND {_RANGE}
"""

NETWORK_LOOKUPS_SQL = f"""
WITH flows AS ({FLOW_ROWS_SQL})
SELECT operatorkey, operatorlabel, pointkey, pointlabel, directionkey,
       list_sort(list_distinct(list(indicator))) AS indicators,
       min(periodfrom) AS first_period, max(periodfrom) AS last_period
FROM flows GROUP BY 1, 2, 3, 4, 5
"""

OPERATOR_DAILY_BALANCE_SQL = f"""
WITH flows AS ({FLOW_ROWS_SQL})
SELECT operatorkey, CAST(periodfrom AS DATE) AS day,
       coalesce(sum(CASE WHEN directionkey = 'entry' THEN value END), 0) AS entry_kwh,
       coalesce(sum(CASE WHEN directionkey = 'exit' THEN value END), 0) AS exit_kwh,
       coalesce(sum(CASE WHEN directionkey = 'entry' THEN value END), 0)
         - coalesce(sum(CASE WHEN directionkey = 'exit' THEN value END), 0) AS net_kwh,
       count(DISTINCT periodfrom) AS n_hours
FROM flows WHERE indicator = 'Physical Flow'
GROUP BY 1, 2
"""

LOAD_GAS_TRANSPARENCY_SQL = FLOW_ROWS_SQL


def point_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily use of firm capacity per point and direction: physical flow / firm technical capacity.

    Both indicators are summed per (point, direction, UTC day) in one
    aggregation; the ratio is null where the capacity is null or zero.
    """
    rows = flow_rows(spark, source_dir, ()).filter(F.col("indicator").isin("Physical Flow", "Firm Technical"))
    value = F.col("value")
    daily = rows.groupBy("pointkey", "directionkey", F.to_date("periodfrom").alias("day")).agg(
        F.sum(F.when(F.col("indicator") == "Physical Flow", value)).alias("flow_kwh"),
        F.sum(F.when(F.col("indicator") == "Firm Technical", value)).alias("firm_kwh"),
    )
    return daily.withColumn("utilisation", F.try_divide(F.col("flow_kwh"), F.when(F.col("firm_kwh") != 0, F.col("firm_kwh"))))


POINT_UTILISATION_SQL = f"""
WITH flows AS ({FLOW_ROWS_SQL})
SELECT pointkey, directionkey, CAST(periodfrom AS DATE) AS day,
       sum(CASE WHEN indicator = 'Physical Flow' THEN value END) AS flow_kwh,
       sum(CASE WHEN indicator = 'Firm Technical' THEN value END) AS firm_kwh,
       sum(CASE WHEN indicator = 'Physical Flow' THEN value END)
         / nullif(sum(CASE WHEN indicator = 'Firm Technical' THEN value END), 0) AS utilisation
FROM flows WHERE indicator IN ('Physical Flow', 'Firm Technical')
GROUP BY 1, 2, 3
"""
