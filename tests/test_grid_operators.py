"""Grid-operator publications on frames made up for the test."""

from __future__ import annotations

from wattframe.plans.grid_operators import load_grid_operator_frames
from wattframe.sinks.tables import TableStore


def test_forecasts_replace_and_series_append(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    forecast = spark.createDataFrame([("2024-01-01", 1.0)], "Datum string, Wert double")
    extrapolation = spark.createDataFrame([("2024-01-01", 2.0)], "`Datum von` string, `50Hertz (MW)` double")
    later = spark.createDataFrame([("2024-01-02", 3.0, 4.0)], "`Datum von` string, `50Hertz (MW)` double, `Amprion (MW)` double")
    load_grid_operator_frames(store, {"prognose_solar": forecast, "hochrechnung_solar": extrapolation})
    load_grid_operator_frames(store, {"prognose_solar": forecast, "hochrechnung_solar": later})
    assert store.read("prognose_solar").count() == 1
    rows = sorted(map(tuple, store.read("hochrechnung_solar").select("datum_von", "50hertz_mw", "amprion_mw").collect()))
    assert rows == [("2024-01-01", 2.0, None), ("2024-01-02", 3.0, 4.0)]
