"""Catalog upsert keeps what it does not refresh; dataset copies keep time partitioning."""

from __future__ import annotations

import datetime as dt
import os

from wattframe.plans import catalog
from wattframe.sinks.tables import TableStore


def test_refresh_keeps_hull_and_unsupplied_columns(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    # An existing catalog row made up for the test, with a contact address and a hull.
    existing = spark.createDataFrame(
        [("raw", dt.date(2020, 1, 1), dt.date(2020, 1, 2), "old", "old", "old", "ops@example.invalid", 1, 1, None, None,
          [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)])],
        catalog.METADATA_SCHEMA,
    )
    store.replace(existing, "metadata")
    run = dt.date(2025, 1, 10)
    row = catalog.refresh_catalog(spark, sf001, data_source="src", license="lic", description="desc", run_date=run, store=store).first()
    assert (row.data_source, row.license, row.tables, row.crawl_date) == ("src", "lic", 12, run)
    assert row.contact == "ops@example.invalid" and row.data_date == dt.date(2020, 1, 2)
    stored = store.read("metadata").collect()
    assert len(stored) == 1 and len(stored[0].concave_hull_geometry) == 4
    catalog.refresh_catalog(spark, sf001, run_date=run, store=store)
    assert store.read("metadata").count() == 1


def test_new_catalog_row_defaults(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    run = dt.date(2025, 1, 10)
    row = catalog.refresh_catalog(spark, sf001, run_date=run, store=store).first()
    assert row.data_date == run and row.contact is None and row.size > 0
    assert row.temporal_start is not None and row.temporal_end >= row.temporal_start


def test_copy_keeps_month_partitions(spark, sf001, scratch_dir):
    rows = {r.table_name: r for r in catalog.copy_dataset(spark, sf001, f"{scratch_dir}/copy").collect()}
    assert all(r.matches for r in rows.values()) and len(rows) == 12
    folders = os.listdir(f"{scratch_dir}/copy/gas_flows/version=000001")
    assert any(f.startswith("month=2024-01-01") for f in folders)
    assert not any(f.startswith("month=") for f in os.listdir(f"{scratch_dir}/copy/regions/version=000001"))
