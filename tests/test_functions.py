"""Column functions and small operators on rows built here, with hand-worked expected values."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattframe.functions.numbers import parse_number, per_barrel_to_per_kwh, per_gj_to_per_kwh
from wattframe.functions.times import parse_timestamp, time_bucket
from wattframe.operators.incremental import missing_ranges, slice_ranges
from wattframe.operators.projection import clean_name, measure_name, net_generation
from wattframe.operators.series import deaccumulate, previous_row, upsample_backfill
from wattframe.plans.industrial import melt_timesteps
from wattframe.plans.prices import align_rates, month_start_rates
from wattframe.plans.regions import code_parents


def test_parse_number(spark):
    rows = spark.createDataFrame([("1.234,5",), ("12,5 %",), ("-",), (None,), ("Null",), (" 0,5 ",)], "s string")
    got = [r[0] for r in rows.select(parse_number("s", decimal=",", thousands=".", strip=("%",))).collect()]
    assert got == [1234.5, 12.5, None, None, None, 0.5]


def test_parse_number_rejects_words(spark):
    rows = spark.createDataFrame([("NaN",), ("Infinity",), ("1e3",), ("abc",)], "s string")
    got = [r[0] for r in rows.select(parse_number("s")).collect()]
    assert got == [None, None, 1000.0, None]


def test_time_bucket_weeks_start_on_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 3, 13, 0),), (dt.datetime(2024, 1, 7, 23, 59),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(time_bucket("t", "7 days")).collect()]
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)]


def test_time_bucket_before_origin(spark):
    df = spark.createDataFrame([(dt.datetime(1999, 12, 31, 5, 0),)], "t timestamp_ntz")
    assert df.select(time_bucket("t", "1 day")).first()[0] == dt.datetime(1999, 12, 31)


def test_parse_timestamp_dst_hour_is_null(spark):
    df = spark.createDataFrame([("2013/10/27 2A:00:00",), ("2013/10/27 02:00:00",)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s", ["yyyy/MM/dd HH:mm:ss"]).cast("timestamp_ntz")).collect()]
    assert got == [None, dt.datetime(2013, 10, 27, 2, 0)]


def test_deaccumulate(spark):
    times = [dt.datetime(2024, 1, 1, 22), dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 0),
             dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 2, 2)]
    df = spark.createDataFrame([("c", t, v) for t, v in zip(times, [50.0, 60.0, 60.0, 0.0, 4.0])], "cell string, time timestamp_ntz, ssr double")
    got = [r.ghi for r in deaccumulate(df, "ssr", ["cell"], "time", "ghi").orderBy("time").collect()]
    assert got == [0.0, 10.0, 0.0, 0.0, 4.0]


def test_previous_row_crosses_pieces(spark):
    # A long series split by day: the first row of each day must see the last row of the day before.
    rows = [("m", dt.datetime(2024, 1, d, h), float(d * 100 + h)) for d in (1, 2, 4) for h in (0, 12)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    got = previous_row(df, ["k"], "t", ["v"]).orderBy("t").select("prev_t", "prev_v").collect()
    want_t = [None] + [r[1] for r in rows[:-1]]
    assert [r.prev_t for r in got] == want_t
    assert [r.prev_v for r in got] == [None] + [r[2] for r in rows[:-1]]


def test_upsample_backfill_takes_next_row_even_if_null(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 1.0), (1, dt.date(2024, 1, 3), None), (1, dt.date(2024, 1, 4), 3.0), (1, dt.date(2024, 1, 6), 4.0)],
        "k int, d date, v double",
    )
    got = [r.v for r in upsample_backfill(df, "d", ["k"], ["v"]).orderBy("d").collect()]
    assert got == [1.0, None, None, 3.0, 4.0, 4.0]


def test_align_rates_uses_price_dates_only(spark):
    prices = spark.createDataFrame([(dt.date(2024, 1, d), float(d)) for d in (1, 3, 5, 7)], "date date, p double")
    rates = spark.createDataFrame([(dt.date(2024, 1, 1), 0.9), (dt.date(2024, 1, 4), 0.8), (dt.date(2024, 1, 5), 0.7)], "date date, r double")
    got = [r.r for r in align_rates(prices, rates, "r").orderBy("date").collect()]
    assert got == [0.9, 0.7, 0.7, 0.7]


def test_month_start_rates_then_price_dates(spark):
    rates = spark.createDataFrame([(dt.date(2024, 1, 2), 1.0), (dt.date(2024, 1, 15), 2.0), (dt.date(2024, 2, 3), 3.0)], "date date, rate double")
    starts = month_start_rates(rates, "rate").orderBy("date").collect()
    assert [(r.date, r.rate) for r in starts] == [(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 2, 1), 3.0)]
    prices = spark.createDataFrame([(dt.date(2024, m, 1), 10.0) for m in (1, 2, 3)], "date date, p double")
    joined = prices.join(month_start_rates(rates, "rate"), "date", "left").withColumn("_s", F.lit(1))
    from wattframe.operators.series import fill_gaps

    got = [r.rate for r in fill_gaps(joined, ["rate"], ["_s"], "date", ["forward"]).orderBy("date").collect()]
    assert got == [1.0, 3.0, 3.0]


def test_unit_conversions(spark):
    row = spark.range(1).select(per_barrel_to_per_kwh(F.lit(79.5) * 1.0).alias("oil"), per_gj_to_per_kwh(F.lit(10.0)).alias("coal")).first()
    assert row.oil == pytest.approx(0.05)
    assert row.coal == pytest.approx(0.036)


def test_code_parents_keep_leading_zeros(spark):
    df = spark.createDataFrame([("DEA2D",), ("01067",)], "c string")
    got = df.select(*code_parents(F.col("c"), {"nuts2": 4, "nuts1": 3, "country": 2})).collect()
    assert tuple(got[0]) == ("DEA2", "DEA", "DE")
    assert got[1][1] == "010"


def test_melt_timesteps_first_and_last_step(spark):
    values = ["1.5"] + [""] * 35134 + ["2.5"]
    line = "\t".join(["7"] + values) + "\t"
    lines = spark.createDataFrame([("f", 0, "id\t..."), ("f", 1, line)], "file_name string, line_no int, line string")
    out = melt_timesteps(lines)
    assert out.count() == 35136
    first = out.filter("value = 1.5").first()
    last = out.filter("value = 2.5").first()
    assert first.timestamp.replace(tzinfo=None) == dt.datetime(2015, 12, 31, 23, 0)
    assert last.timestamp.replace(tzinfo=None) == dt.datetime(2016, 12, 31, 22, 45)
    assert out.filter(F.col("value").isNull()).count() == 35134


def test_slice_ranges(spark):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("z", base, base + dt.timedelta(days=10))], "zone string, range_start timestamp_ntz, range_end timestamp_ntz")
    got = [(r.slice_start.day, r.slice_end.day) for r in slice_ranges(df, "4 days").orderBy("slice_start").collect()]
    assert got == [(1, 5), (5, 9), (9, 11)]


def test_missing_ranges_backfill_and_catch_up(spark):
    ext = spark.createDataFrame(
        [("a", dt.datetime(2024, 3, 1), dt.datetime(2024, 6, 1)), ("b", None, None)],
        "zone string, first timestamp_ntz, latest timestamp_ntz",
    )
    out = missing_ranges(ext, ["zone"], "2024-01-01 00:00:00", "2024-12-01 00:00:00", "1 hour", "2015-01-01 00:00:00",
                         "2024-09-01 00:00:00", zoned=False).orderBy("zone", "kind").collect()
    got = [(r.zone, r.kind, r.range_start, r.range_end) for r in out]
    assert got == [
        ("a", "backfill", dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)),
        ("a", "catch_up", dt.datetime(2024, 6, 1), dt.datetime(2024, 8, 31, 23)),
        ("b", "backfill", dt.datetime(2024, 1, 1), dt.datetime(2024, 8, 31, 23)),
    ]


def test_net_generation(spark):
    df = spark.createDataFrame([(10.0, 3.0, 5.0, 2.0)], "coal_actual_aggregated double, coal_actual_consumption double, gas_actual_aggregated double, pump_actual_consumption double")
    row = net_generation(df).first()
    assert (row.coal, row.gas, row.pump) == (7.0, 5.0, -2.0)


def test_name_profiles():
    assert clean_name("Anzeigename (Karte)", "identifier") == "anzeigename_karte"
    assert clean_name("Nennleistung Ladeeinrichtung [kW]", "identifier") == "nennleistung_ladeeinrichtung_kw"
    assert clean_name("Längengrad", "identifier") == "laengengrad"
    assert clean_name("Wind Offshore", "snake") == "wind_offshore"


def test_measure_names_take_words_and_unit(spark):
    headers = ["GERMANY_AVERAGE_CAPACITY_PRICE_[(EUR/MW)/h]", "TOTAL_DEMAND_[MW]", "AT_MARGINAL_ENERGY_PRICE_[EUR/MWh]", "DATE_FROM", "PRODUCT"]
    rows = spark.createDataFrame([(h,) for h in headers], "header string")
    names = [row[0] for row in rows.select(measure_name(F.col("header"))).collect()]
    assert names == ["germany_average_capacity_price_eur_mwh", "total_demand_mw", "at_marginal_energy_price_eur_mwh", "date_from", "product"]
