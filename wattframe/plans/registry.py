"""Plant registry: units read from XML shards, capacity summaries and the registry load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattframe.operators.catalog import check_primary_key
from wattframe.session import dataset_store_root, ensure_utc, read_table
from wattframe.sinks.tables import TableStore, keep_best, write_routed

UNIT_KEY = "EinheitMastrNummer"
TABLE_FUNCTION_NAME = "national_generation_year_country"


def current_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per unit: the record with the greatest last-update text."""
    units = read_table(spark, source_dir, "units")
    return keep_best(units, [UNIT_KEY], [F.col("DatumLetzteAktualisierung").desc(), *[F.col(c).desc_nulls_last() for c in units.columns]])


def commissioning_year(c: Column) -> Column:
    """Year of a valid ``yyyy-MM-dd`` date, else null (``0001-01-01`` is year 1)."""
    valid = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(valid, F.year(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))).cast("long")


def capacity_by_year_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total gross capacity (kW) by commissioning year, country and technology."""
    units = current_units(spark, source_dir)
    return (
        units.groupBy(
            commissioning_year(F.col("Inbetriebnahmedatum")).alias("year"),
            F.col("Land").alias("country"),
            F.col("Energietraeger").alias("technology"),
        )
        .agg(F.sum("Bruttoleistung").alias("total_production"))
        .orderBy(F.col("year").asc_nulls_last(), F.col("country").asc_nulls_last(), F.col("technology").asc_nulls_last())
    )


def order_limit(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest units by gross capacity (nulls last, ties by unit number).

    ``orderBy().limit()`` plans as a top-k per task and a merge of those, so no
    full sort of the registry happens.
    """
    top = (
        current_units(spark, source_dir)
        .select(UNIT_KEY, "Energietraeger", "Bruttoleistung")
        .orderBy(F.col("Bruttoleistung").desc_nulls_last(), F.col(UNIT_KEY).asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("Bruttoleistung").desc_nulls_last(), F.col(UNIT_KEY).asc()))
    return top.select(rank.cast("int").alias("rank"), UNIT_KEY, "Energietraeger", "Bruttoleistung")


# SQL body of the published table function; it names the files, so each call lists them anew.
CAPACITY_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}()
RETURNS TABLE (year BIGINT, country STRING, technology STRING, total_production DOUBLE)
RETURN
  SELECT CAST(CASE WHEN Inbetriebnahmedatum RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
                   THEN year(try_to_timestamp(Inbetriebnahmedatum, 'yyyy-MM-dd')) END AS BIGINT) AS year,
         Land AS country, Energietraeger AS technology, sum(Bruttoleistung) AS total_production
  FROM (
    SELECT *, row_number() OVER (PARTITION BY EinheitMastrNummer ORDER BY DatumLetzteAktualisierung DESC) AS rn
    FROM parquet.`{path}`
  ) WHERE rn = 1
  GROUP BY 1, 2, 3
  ORDER BY year ASC NULLS LAST, country ASC NULLS LAST, technology ASC NULLS LAST
"""


def register_table_function(spark: SparkSession, source_dir: str, name: str = TABLE_FUNCTION_NAME) -> DataFrame:
    """Publish the capacity summary as a SQL table function and call it.

    The function reads the units table at each call, so it sees rows added after
    it was registered.
    """
    ensure_utc(spark)
    spark.sql(CAPACITY_FUNCTION_SQL.format(name=name, path=f"{source_dir.rstrip('/')}/units.parquet"))
    return spark.sql(f"SELECT * FROM {name}()")


# ----------------------------------------------------------------- registry load
DATE_COLUMNS_PATTERN = "Datum"
REGISTRY_COLUMNS = (
    "table_name", "EinheitMastrNummer", "NameStromerzeugungseinheit", "Energietraeger", "Bruttoleistung",
    "Inbetriebnahmedatum", "EinheitBetriebsstatus", "Postleitzahl", "Land", "Breitengrad", "Laengengrad",
    "DatumLetzteAktualisierung", "NetzbetreiberpruefungStatus",
)


def registry_timestamp(c: Column) -> Column:
    """``yyyy-MM-dd`` or ISO date-time text to ``timestamp_ntz``; fractions beyond 6 digits are cut.

    Empty text and impossible dates give null.
    """
    trimmed = F.regexp_replace(F.trim(c), r"(\.[0-9]{1,6})[0-9]*$", "$1")
    return F.when(trimmed != "", trimmed.try_cast("timestamp_ntz"))


def coerce_by_name(df: DataFrame, pattern: str = DATE_COLUMNS_PATTERN) -> DataFrame:
    """Cast every column whose name contains ``pattern`` (in any case) to a timestamp."""
    return df.select(
        *[registry_timestamp(F.col(c)).alias(c) if pattern.lower() in c.lower() else F.col(c) for c in df.columns]
    )


def registry_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    units = read_table(spark, source_dir, "units").distinct()
    typed = coerce_by_name(units).withColumn("table_name", F.regexp_replace("shard", r"_[0-9]+\.xml$", ""))
    return typed.select(*REGISTRY_COLUMNS, *(c for c in typed.columns if c not in (*REGISTRY_COLUMNS, "shard")))


def load_unit_registry(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the shards of a release by file prefix and record primary-key violations.

    The rows are written once, partitioned by table name, and replace the release
    stored before. All of the release's columns are kept; the known ones are returned.
    """
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, "registry"))
    rows = registry_rows(spark, source_dir)
    write_routed(store, rows, "units", "table_name")
    stored = store.read("units")
    store.replace(check_primary_key(stored, [UNIT_KEY], group_by=["table_name"]), "primary_key_violations")
    return stored.select(*REGISTRY_COLUMNS)


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_primary_key(registry_rows(spark, source_dir), [UNIT_KEY], group_by=["table_name"])


# ----------------------------------------------------------------- reference SQL (DuckDB)
CURRENT_UNITS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY EinheitMastrNummer ORDER BY DatumLetzteAktualisierung DESC) AS rn
  FROM units
) WHERE rn = 1
"""

CAPACITY_BY_YEAR_COUNTRY_SQL = f"""
WITH u AS ({CURRENT_UNITS_SQL})
SELECT CAST(CASE WHEN regexp_full_match(Inbetriebnahmedatum, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN year(try_strptime(Inbetriebnahmedatum, '%Y-%m-%d')) END AS BIGINT) AS year,
       Land AS country, Energietraeger AS technology, sum(Bruttoleistung) AS total_production
FROM u GROUP BY 1, 2, 3
"""

ORDER_LIMIT_SQL = f"""
WITH u AS ({CURRENT_UNITS_SQL})
SELECT CAST(row_number() OVER (ORDER BY Bruttoleistung DESC NULLS LAST, EinheitMastrNummer) AS INTEGER) AS rank,
       EinheitMastrNummer, Energietraeger, Bruttoleistung
FROM u ORDER BY Bruttoleistung DESC NULLS LAST, EinheitMastrNummer LIMIT 10
"""

REGISTER_TABLE_FUNCTION_SQL = CAPACITY_BY_YEAR_COUNTRY_SQL
