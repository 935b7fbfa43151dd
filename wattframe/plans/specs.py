"""Dataset specs: the package's loaders expressed as snapshot and temporal transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.plans import gas, meters, prices, regions
from wattframe.plans.loader import DatasetSpec, TemporalTable, load_dataset
from wattframe.session import read_table

ENERGY_SPECS = (
    DatasetSpec(
        name="meters",
        temporal=lambda spark, src: {"consumption": meters.parse_readings(read_table(spark, src, "meter_readings"))},
        temporal_tables={"consumption": TemporalTable(("meter_id", "ts"), "ts", meters.winner_order)},
    ),
    DatasetSpec(
        name="gas",
        temporal=lambda spark, src: {
            table: gas.normalize_flows(read_table(spark, src, "gas_flows")).filter(F.col("indicator") == indicator)
            for indicator, table in gas.INDICATOR_TABLES.items()
        },
        temporal_tables={
            table: TemporalTable(gas.FLOW_KEYS, "periodfrom", gas.version_order) for table in gas.INDICATOR_TABLES.values()
        },
    ),
    DatasetSpec(
        name="regions",
        snapshot=lambda spark, src: {"nuts": regions.nuts_table(spark, src)},
    ),
    DatasetSpec(
        name="oil_prices",
        snapshot=lambda spark, src: {"opec": prices.oil_prices(spark, src)},
    ),
)


def load_energy_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every spec'd dataset through the generic loader; one row per written table."""
    out = None
    for spec in ENERGY_SPECS:
        part = load_dataset(spark, spec, source_dir)
        out = part if out is None else out.unionByName(part)
    return out
