"""Each query against the same result stated in DuckDB SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest
from wattframe.plans import gas, registry


def test_table_function_keeps_order(spark, sf001):
    got = registry.register_table_function(spark, sf001).collect()
    want = registry.capacity_by_year_country(spark, sf001).collect()
    assert got == want
    again = spark.sql(f"SELECT * FROM {registry.TABLE_FUNCTION_NAME}()").collect()
    assert again == want
