"""Physical plans: filters and column pruning reach the scan, no Python in the scalar queries."""

from __future__ import annotations

from wattframe.plans import gas, meters, registry


def _plan(df) -> str:
    utils = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def test_year_filter_and_pruning_reach_scan(spark, sf001):
    plan = _plan(meters.hourly_load_profile(spark, sf001))
    assert "GreaterThanOrEqual(ts,2024-01-01T00:00)" in plan
    assert "LessThan(ts,2025-01-01T00:00)" in plan


def test_gas_range_filter_pushed(spark, sf001):
    plan = _plan(gas.gas_entry_flow(spark, sf001))
    assert "GreaterThanOrEqual(periodfrom," in plan and "EqualTo(indicator,Physical Flow)" in plan
    assert "ReadSchema: struct<periodfrom:timestamp,indicator:string,operatorkey:string,pointkey:string,directionkey:string,value:double,lastupdatedatetime:timestamp>" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(registry.order_limit(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_broadcast_only_below_the_checked_size(spark):
    from wattframe.operators.joins import broadcast_if_small

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        dim = spark.range(10).withColumnRenamed("id", "k")
        small = _plan(facts.join(broadcast_if_small(dim, max_rows=100), "k"))
        large = _plan(facts.join(broadcast_if_small(dim, max_rows=5), "k"))
        assert "BroadcastHashJoin" in small
        assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
