"""Region polygons and postcodes: centroids, parent codes, simplified outlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.operators.geo import region_centroids, simplify_vertices
from wattframe.operators.joins import broadcast_if_small
from wattframe.session import dataset_store_root, read_table
from wattframe.sinks.tables import TableStore
from wattframe.sources.text import file_lines, split_fields

POSTCODE_FILE = "landing/regions/postcodes.csv"


def code_parents(code: Column, lengths: dict[str, int]) -> list[Column]:
    """Parent codes by prefix, e.g. {'nuts2': 4, 'nuts1': 3} for a level-3 code."""
    return [F.substring(code, 1, n).alias(name) for name, n in lengths.items()]


def nuts_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every region with its trimmed name and planar centroid."""
    regions = read_table(spark, source_dir, "regions").withColumn("name_latn", F.trim("name_latn"))
    return region_centroids(regions)


def postcode_rows(spark: SparkSession, source_dir: str, path: str = POSTCODE_FILE) -> DataFrame:
    """(code, nuts3) per data line of the landed postcode list; quotes removed, leading zeros kept."""
    files = read_table(spark, source_dir, "landed_files").filter(F.col("path") == path)
    lines = file_lines(files, encoding="ISO-8859-1", sep="\r\n")
    data = lines.filter((F.col("line_no") > 0) & (F.trim("line") != ""))
    fields = data.select(split_fields("line", ";", "'").alias("f"))

    def clean(c):
        return F.trim(F.regexp_replace(c, "'", ""))

    return fields.select(clean(F.try_element_at("f", F.lit(1))).alias("code"), clean(F.try_element_at("f", F.lit(2))).alias("nuts3"))


def load_regions(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write table ``nuts`` (regions with centroids) and ``plz`` (postcodes with parents and centroid)."""
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, "regions"))
    store.replace(nuts_table(spark, source_dir), "nuts")
    level3 = store.read("nuts").filter(F.col("levl_code") == 3).select(
        F.col("nuts_id").alias("nuts3"), "longitude", "latitude"
    )
    codes = postcode_rows(spark, source_dir)
    plz = codes.join(broadcast_if_small(level3), "nuts3", "left").select(
        "code", *code_parents(F.col("nuts3"), {"nuts1": 3, "nuts2": 4}), "nuts3", "longitude", "latitude"
    ).select("code", "nuts1", "nuts2", "nuts3", "longitude", "latitude")
    store.replace(plz, "plz")
    return store.read("plz").select("code", "nuts1", "nuts2", "nuts3", "longitude", "latitude")


def region_outline_points(spark: SparkSession, source_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Vertices kept when every region ring is simplified with ``tolerance`` degrees."""
    return simplify_vertices(read_table(spark, source_dir, "regions"), "nuts_id", tolerance)
