"""Reanalysis weather grid: cell table, regional means and the zone map.

Cells carry float noise in their coordinates, so coordinates are snapped to two
decimals first. Radiation and precipitation are accumulated since midnight;
radiation is turned into hourly amounts per cell. Cells are matched to region
polygons once per distinct cell; the (cell, region) map is then joined to the
hourly rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.geometry import strictly_within_sql
from wattframe.functions.numbers import snap, wind_speed
from wattframe.functions.times import time_bucket
from wattframe.operators.geo import assign_zone, coverage_hull, point_in_polygon
from wattframe.operators.joins import broadcast_if_small
from wattframe.operators.series import deaccumulate
from wattframe.session import dataset_store_root, read_table
from wattframe.sinks.tables import TableStore, keep_best, skip_loaded

CELL = ["latitude", "longitude"]
CELL_COLUMNS = (
    "time", "latitude", "longitude", "temp_air", "ghi", "wind_meridional", "wind_zonal", "wind_speed", "precipitation",
)
MEASURES = ("temp_air", "ghi", "wind_meridional", "wind_zonal", "wind_speed", "precipitation")
KELVIN = 273.15


def cell_rows(weather: DataFrame) -> DataFrame:
    """One row per (time, snapped cell) with derived measures and hourly radiation."""
    snapped = weather.select(
        "time",
        snap(F.col("latitude")).alias("latitude"),
        snap(F.col("longitude")).alias("longitude"),
        F.col("t2m").alias("temp_air"),
        F.col("u10").alias("wind_zonal"),
        F.col("v10").alias("wind_meridional"),
        F.col("tp").alias("precipitation"),
        "ssr",
    )
    one = keep_best(
        snapped, ["time", *CELL],
        [F.col(c).desc_nulls_last() for c in ("temp_air", "ssr", "wind_zonal", "wind_meridional", "precipitation")],
    )
    derived = one.withColumn("wind_speed", wind_speed("wind_zonal", "wind_meridional"))
    return deaccumulate(derived, "ssr", CELL, "time", "ghi").select(*CELL_COLUMNS)


def cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return cell_rows(read_table(spark, source_dir, "weather_cells"))


def regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "regions")


def grid_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct snapped cell coordinates, straight from the raw table (a narrow scan)."""
    raw = read_table(spark, source_dir, "weather_cells")
    return raw.select(snap(F.col("latitude")).alias("latitude"), snap(F.col("longitude")).alias("longitude")).distinct()


def cell_regions(cell_table: DataFrame, region_table: DataFrame) -> DataFrame:
    """(latitude, longitude, nuts_id) for every region of every level that strictly contains a cell."""
    distinct_cells = cell_table.select(*CELL).distinct()
    return point_in_polygon(distinct_cells, region_table.select("nuts_id", "geometry")).select(*CELL, "nuts_id")


def regional_means(cell_table: DataFrame, mapping: DataFrame) -> DataFrame:
    """Unweighted mean per (time, region) of every numeric column, coordinates included."""
    joined = cell_table.join(broadcast_if_small(mapping), CELL, "inner")
    measures = [c for c in MEASURES if c in cell_table.columns]
    return joined.groupBy("time", "nuts_id").agg(
        *[F.avg(c).alias(c) for c in ("latitude", "longitude", *measures)]
    ).select("time", *CELL, *measures, "nuts_id")


def load_reanalysis_weather(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the cell table ``ecmwf`` and the regional table ``ecmwf_eu``; return the cell table."""
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, "weather"))
    store.replace(cells(spark, source_dir), "ecmwf", sort_within=["time"])
    cell_table = store.read("ecmwf")
    mapping = cell_regions(grid_points(spark, source_dir), regions(spark, source_dir))
    store.replace(mapping, "ecmwf_cell_regions")
    store.replace(regional_means(cell_table, store.read("ecmwf_cell_regions")), "ecmwf_eu")
    return cell_table.select(*CELL_COLUMNS)


def regional_temperature(
    spark: SparkSession,
    source_dir: str,
    nuts_id: str = "DE",
    start: str = "2024-01-01 00:00:00",
    end: str = "2024-06-30 23:00:00",
    width: str = "1 day",
) -> DataFrame:
    """Mean air temperature (°C) of one region per bucket, from its hourly means.

    Only the range's times, coordinates and temperatures are read. Of repeated
    rows of a cell and hour the highest temperature counts, as in the cell table.
    """
    low, high = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    raw = read_table(spark, source_dir, "weather_cells").filter((F.col("time") >= low) & (F.col("time") <= high))
    snapped = raw.select("time", snap(F.col("latitude")).alias("latitude"), snap(F.col("longitude")).alias("longitude"), "t2m")
    region = regions(spark, source_dir).filter(F.col("nuts_id") == nuts_id)
    inside = snapped.join(cell_regions(snapped, region), CELL, "left_semi")
    hourly = inside.groupBy("time", *CELL).agg(F.max("t2m").alias("t2m")).groupBy("time").agg(F.avg("t2m").alias("t2m"))
    return hourly.groupBy(time_bucket("time", width).alias("time")).agg(F.avg(F.col("t2m") - F.lit(KELVIN)).alias("temp_air"))


def cell_zones(cell_table: DataFrame, region_table: DataFrame, level: int = 3) -> DataFrame:
    """One zone per distinct cell: the smallest level-``level`` region id containing it, else 'x'."""
    level_regions = region_table.filter(F.col("levl_code") == level).select("nuts_id", "geometry")
    return assign_zone(cell_table.select(*CELL).distinct(), level_regions, CELL, "nuts_id", default="x")


# Sea areas as (zone, outline of longitude and latitude): the German Bight, then the waters east of it.
SEA_ZONES = (
    ("100000", ((3.0, 54.05), (7.05, 54.05), (7.05, 57.0), (3.0, 57.0), (3.0, 54.05))),
    ("100001", ((6.55, 54.55), (17.0, 54.55), (17.0, 57.0), (6.55, 57.0), (6.55, 54.55))),
)
Areas = Sequence[tuple[str, Sequence[tuple[float, float]]]]


def overlay_zones(points: DataFrame, areas: Areas, zone: str = "zone") -> DataFrame:
    """Let each area in turn take over the points strictly inside its closed outline; later ones win."""
    for name, outline in areas:
        corners = ", ".join(f"named_struct('x', {float(x)!r}D, 'y', {float(y)!r}D)" for x, y in outline)
        inside = F.expr(strictly_within_sql(f"array(array(array({corners})))", "longitude", "latitude"))
        points = points.withColumn(zone, F.when(inside, name).otherwise(F.col(zone)))
    return points


def weather_zone_map(spark: SparkSession, source_dir: str, store: TableStore | None = None, areas: Areas = SEA_ZONES) -> DataFrame:
    """One zone per weather cell: its level-3 region, ``0`` outside all, or the sea area laid over it.

    The map is a table of its own. Later calls only place cells that it lacks.
    """
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, "weather"))
    known = store.read("weather_zones") if store.exists("weather_zones") else None
    new = skip_loaded(grid_points(spark, source_dir), known, CELL)
    if known is None or not new.isEmpty():
        level3 = regions(spark, source_dir).filter(F.col("levl_code") == 3).select(F.col("nuts_id").alias("zone"), "geometry")
        store.append(overlay_zones(assign_zone(new, level3, CELL, "zone", default="0"), areas), "weather_zones")
    return store.read("weather_zones").select(*CELL, "zone")


def regional_weather(cell_table: DataFrame, zones: DataFrame) -> DataFrame:
    joined = cell_table.join(broadcast_if_small(zones.filter(F.col("nuts_id") != "x")), CELL, "inner")
    return joined.groupBy("time", F.col("nuts_id").alias("nuts")).agg(
        *[F.avg(c).alias(c) for c in ("temp_air", "ghi", "wind_zonal", "wind_meridional", "wind_speed", "precipitation")]
    ).select(
        "time", "nuts", F.substring("nuts", 1, 2).alias("country"),
        "temp_air", "ghi", "wind_zonal", "wind_meridional", "wind_speed", "precipitation",
    )


def load_regional_weather(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Keep the cell-to-zone map as a table, then write the regional hourly table ``cosmo``."""
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, "weather"))
    cell_table = cells(spark, source_dir)
    store.replace(cell_zones(grid_points(spark, source_dir), regions(spark, source_dir)), "cell_zones")
    store.replace(regional_weather(cell_table, store.read("cell_zones")), "cosmo")
    return store.read("cosmo")


def weather_coverage_hull(spark: SparkSession, source_dir: str, ratio: float = 0.5) -> DataFrame:
    """Concave hull of the distinct grid points (coordinates rounded to 2 decimals) of the weather table."""
    points = read_table(spark, source_dir, "weather_cells").select(
        F.lit("weather_cells").alias("dataset"),
        F.bround("longitude", 2).alias("x"),
        F.bround("latitude", 2).alias("y"),
    ).distinct()
    return coverage_hull(points, ["dataset"], ratio=ratio)


# ----------------------------------------------------------------- reference SQL (DuckDB)
LOAD_REANALYSIS_WEATHER_SQL = """
WITH snapped AS (
  SELECT DISTINCT time, round_even(latitude, 2) AS latitude, round_even(longitude, 2) AS longitude,
         t2m, u10, v10, tp, ssr
  FROM weather_cells
), ordered AS (
  SELECT *, ssr - lag(ssr) OVER (PARTITION BY latitude, longitude ORDER BY time) AS diff FROM snapped
)
SELECT time, latitude, longitude, t2m AS temp_air,
       CASE WHEN hour(time) = 0 OR diff IS NULL OR diff < 0 THEN 0 ELSE diff END AS ghi,
       v10 AS wind_meridional, u10 AS wind_zonal, sqrt(u10 * u10 + v10 * v10) AS wind_speed, tp AS precipitation
FROM ordered
"""
