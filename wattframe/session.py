"""Spark session defaults and access to the raw tables of a dataset folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, adaptive execution (partition
# coalescing and skew-join splitting), Arrow for the few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.ui.enabled": "false",
}

RAW_TABLES = (
    "meter_readings",
    "weather_cells",
    "regions",
    "gas_flows",
    "auctions",
    "auction_bids",
    "load_profiles",
    "units",
    "payloads",
    "market_lines",
    "price_quotes",
    "landed_files",
)


def build_session(app: str = "wattframe", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All zoned times are handled in UTC; local times are converted explicitly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table, stored as ``<source_dir>/<name>.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one, else the SQL
    warehouse folder; both are shared locations on a real cluster.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir")
    return value.rstrip("/")


# Version of the stored table layout; a new layout is written beside an old one.
STORE_LAYOUT = "v1"


def dataset_store_root(spark: SparkSession, source_dir: str, dataset: str = "raw") -> str:
    """Folder that holds the tables loaded from one source folder.

    Each source folder gets its own namespace so loads of different inputs never
    merge into one table. ``spark.wattframe.store.dir`` overrides the shared folder.
    """
    base = os.path.basename(source_dir.rstrip("/")) or "root"
    path = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    # The file system names the folder in full, whatever the working directory.
    tag = hashlib.sha1(files.makeQualified(path).toString().removeprefix("file:").encode()).hexdigest()[:10]
    warehouse = spark.conf.get("spark.wattframe.store.dir", None) or shared_dir(spark)
    return f"{warehouse}/wattframe-{STORE_LAYOUT}/{dataset}/{base}-{tag}"
