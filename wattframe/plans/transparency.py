"""Transparency-platform power data: prices, load, forecasts, generation, border flows and plants.

The platform answers with one CSV text per table, zone and week. Local times carry their
offset, and headers take three forms: a plain series name, ``0`` where there is just one
value, and a pair of technology or plant and direction, written either as a tuple or on
two lines. The loader turns all of them into one long layout in UTC, where the newest file
that holds an hour counts, and keeps one table per platform table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.times import time_bucket
from wattframe.session import dataset_store_root, read_table
from wattframe.sinks.tables import TableStore, keep_best
from wattframe.sources.text import field, split_fields

FOLDER = "transparency"
# Tables without times: one line per plant or unit.
UNIT_TABLES = ("query_installed_generation_capacity_per_unit", "powersystemdata")
RENEWABLE_SERIES = ("solar", "wind_onshore", "wind_offshore")
COLUMNS = ("table_name", "country", "timestamp", "series", "type", "value")


def platform_files(texts: DataFrame, tables: Sequence[str] = ()) -> DataFrame:
    """Files as (table_name, country, path, fetched_at, lines); with ``tables``, the scan skips all others.

    ``country`` is the bidding zone, or both zones of a border. ``texts`` has ``path``,
    ``body`` and ``fetched_at``.
    """
    wanted = F.lit(False)
    for table in tables or ("",):
        wanted |= F.col("path").startswith(f"{FOLDER}/{table}/" if table else f"{FOLDER}/")
    parts = F.split("path", "/")
    lines = F.filter(F.split("body", r"\r?\n"), lambda line: line != "")
    return texts.filter(wanted).select(parts[1].alias("table_name"), parts[2].alias("country"), "path", "fetched_at", lines.alias("lines"))


def hourly_values(files: DataFrame) -> DataFrame:
    """One row per table, zone, UTC time and series: ``type`` tells output from consumption where a plant has both.

    Where files overlap, an hour is taken whole from the one fetched last. Generation per
    technology is net: consumption is subtracted, and missing values count as 0.
    """
    files = files.filter(~F.col("table_name").isin(*UNIT_TABLES))
    two_lines = F.element_at("lines", 1).startswith("name,") & F.coalesce(F.try_element_at("lines", F.lit(2)).startswith("type,"), F.lit(False))
    files = files.select(
        "table_name", "country", "path", "fetched_at",
        split_fields(F.element_at("lines", 1), ",").alias("names"),
        F.when(two_lines, split_fields(F.element_at("lines", 2), ",")).alias("types"),
        F.explode(F.slice("lines", F.when(two_lines, 3).otherwise(2), F.size("lines"))).alias("line"),
    )
    timed = files.withColumn("timestamp", F.substring_index("line", ",", 1).try_cast("timestamp")).filter("timestamp IS NOT NULL")
    newest = keep_best(timed, ["table_name", "country", "timestamp"], [F.desc("fetched_at"), F.desc("path")])

    fields = newest.withColumn("fields", split_fields("line", ","))
    cells = fields.select("table_name", "country", "timestamp", "types", "fields", F.posexplode("names").alias("at", "name")).filter("at > 0")
    pair = F.regexp_extract_all("name", F.lit("'([^']*)'"), 1)
    named = cells.select(
        "table_name", "country", "timestamp",
        F.when(F.col("types").isNotNull(), F.array("name", F.col("types")[F.col("at")])).when(F.size(pair) > 0, pair).otherwise(F.array("name")).alias("head"),
        F.try_element_at("fields", F.col("at") + 1).try_cast("double").alias("value"),
    )
    series = F.when(F.col("head")[0] == "0", "value").when(F.col("table_name") == "query_per_plant", F.col("head")[0]).otherwise(
        F.regexp_replace(F.lower(F.col("head")[0]), "[^a-z0-9]+", "_"))
    # The hours are told apart already, so this sum only joins the two sides of a technology.
    generation = F.col("table_name") == "query_generation"
    value = F.when(~generation, F.col("value")).when(F.col("head")[1] == "Actual Consumption", -F.coalesce("value", F.lit(0.0))).otherwise(F.coalesce("value", F.lit(0.0)))
    kind = F.when(~generation, F.get("head", F.lit(1))).alias("type")
    return named.groupBy("table_name", "country", "timestamp", series.alias("series"), kind).agg(F.sum(value).alias("value"))


def installed_units(files: DataFrame) -> DataFrame:
    """Units with their installed capacity in MW, from the newest file of each zone that lists them."""
    rows = files.filter(F.col("table_name") == UNIT_TABLES[0]).select(
        "country", "path", "fetched_at", split_fields(F.element_at("lines", 1), ",").alias("names"), F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"))
    rows = rows.withColumn("fields", split_fields("line", ","))
    units = rows.select(
        F.col("fields")[0].alias("eic_code"), "country", field("names", "fields", "Name").alias("name"), field("names", "fields", "Production Type").alias("production_type"),
        field("names", "fields", "Voltage Connection Level [kV]").try_cast("double").alias("voltage_kv"),
        field("names", "fields", "Installed Capacity [MW]").try_cast("double").alias("capacity_mw"), "path", "fetched_at")
    return keep_best(units, ["eic_code", "country"], [F.desc("fetched_at"), F.desc("path")]).drop("path", "fetched_at")


def power_plants(files: DataFrame) -> DataFrame:
    """The list of plants with operator, technology and place; codes and places may be missing."""
    rows = files.filter(F.col("table_name") == UNIT_TABLES[1]).select(
        split_fields(F.element_at("lines", 1), ",").alias("names"), F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"))
    rows = rows.withColumn("fields", split_fields("line", ","))
    texts = [F.nullif(field("names", "fields", c), F.lit("")).alias(c) for c in ("eic_code", "name", "company", "country", "energy_source", "technology")]
    numbers = [field("names", "fields", c).try_cast("double").alias(c) for c in ("capacity", "lon", "lat")]
    return rows.select(*texts, *numbers).distinct()


def load_electricity_transparency(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write every platform table and the two plant lists; returns the hourly rows of all tables.

    Each platform table (``query_load``, ``query_generation``, …) is a table of the store,
    sorted by zone and time. ``plants`` lists every name with output data per zone.
    """
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, "transparency"))
    files = platform_files(read_table(spark, source_dir, "provider_texts"))
    store.replace(hourly_values(files), "hourly", partition_by=["table_name"], sort_within=["country", "timestamp", "series"])
    store.publish("hourly", "table_name")
    store.replace(installed_units(files), UNIT_TABLES[0])
    store.replace(power_plants(files), UNIT_TABLES[1])
    hourly = store.read("hourly")
    store.replace(hourly.filter("table_name = 'query_per_plant'").select("country", F.col("series").alias("name")).distinct(), "plants")
    return hourly.select(*COLUMNS)


def platform_rows(spark: SparkSession, source_dir: str, *tables: str) -> DataFrame:
    """Hourly rows of some platform tables, read from their files alone."""
    return hourly_values(platform_files(read_table(spark, source_dir, "provider_texts"), tables))


def day_ahead_price(spark: SparkSession, source_dir: str, start: str | None = None, end: str | None = None, width: str = "1 day") -> DataFrame:
    """Mean day-ahead price (EUR/MWh) per bidding zone and time bucket in UTC; both ends count, none means all."""
    rows = platform_rows(spark, source_dir, "query_day_ahead_prices")
    for bound, inside in ((start, F.col("timestamp").__ge__), (end, F.col("timestamp").__le__)):
        if bound:
            rows = rows.filter(inside(F.lit(f"{bound}+00:00").cast("timestamp")))
    return rows.groupBy(time_bucket("timestamp", width, zoned=True).alias("time"), F.col("country").alias("metric")).agg(F.avg("value").alias("price"))


def residual_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly load per bidding zone that its wind and solar plants leave to others.

    Null where the zone reports none of them at that time. Load and generation meet in one
    aggregation, so neither is joined to the other.
    """
    rows = platform_rows(spark, source_dir, "query_load", "query_generation")
    is_load = (F.col("table_name") == "query_load") & (F.col("series") == "actual_load")
    renewable = (F.col("table_name") == "query_generation") & F.col("series").isin(*RENEWABLE_SERIES)
    hours = rows.filter(is_load | renewable).groupBy("timestamp", "country").agg(
        F.count_if(is_load).alias("loads"), F.max(F.when(is_load, F.col("value"))).alias("load"), F.sum(F.when(renewable, F.col("value"))).alias("renewables"))
    return hours.filter("loads > 0").select("timestamp", "country", "load", "renewables", (F.col("load") - F.col("renewables")).alias("residual_load"))
