"""Readers for file trees, XML, JSON record files and SQL databases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_path_tree(spark: SparkSession, root: str, glob: str = "*", exclude: str | None = None,
                   parts: Mapping[str, str] | None = None) -> DataFrame:
    """Every file under ``root`` matching ``glob`` as (path, content, …path parts).

    ``parts`` maps a column name to a regex with one group applied to the path,
    e.g. ``{"house": r"/House_(\\w+)/"}``; paths containing ``exclude`` (such as
    an ``archive`` folder) are skipped before any content is read.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(root)
    )
    if exclude:
        files = files.filter(~F.col("path").contains(exclude))
    return path_columns(files.select("path", "content", "length"), "path", parts or {})


def path_columns(df: DataFrame, path: str, parts: Mapping[str, str]) -> DataFrame:
    """Add one column per regex capture on the path (empty match gives null)."""
    for name, pattern in parts.items():
        value = F.regexp_extract(F.col(path), pattern, 1)
        df = df.withColumn(name, F.when(value != "", value))
    return df


def scan_xml(spark: SparkSession, paths, row_tag: str, encoding: str = "UTF-8") -> DataFrame:
    """Flat XML records (one row per ``row_tag`` element), values read as text."""
    return (
        spark.read.option("rowTag", row_tag).option("encoding", encoding).option("inferSchema", "false")
        .xml(paths)
    )


def scan_json_records(spark: SparkSession, paths, schema: str, key: str | None = None) -> DataFrame:
    """Records of JSON documents: a bare array, or an array under envelope ``key``.

    ``schema`` is the record type, e.g. ``struct<date: string, price: double>``.
    """
    record = T._parse_datatype_string(schema)
    if key is None:
        return spark.read.schema(record).option("multiLine", "true").json(paths)
    envelope = T.StructType([T.StructField(key, T.ArrayType(record))])
    docs = spark.read.schema(envelope).option("multiLine", "true").json(paths)
    return docs.select(F.inline(F.col(key)))


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_col: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Import a table from a SQL database; a numeric ``partition_col`` splits it into parallel reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_col is not None:
        reader = (
            reader.option("partitionColumn", partition_col).option("lowerBound", str(lower))
            .option("upperBound", str(upper)).option("numPartitions", str(partitions))
        )
    return reader.load()
