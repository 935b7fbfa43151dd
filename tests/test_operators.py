"""Reshaping, set, code, reader, fetch and sink operators on rows and files built by the tests."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import time
import zipfile

import pytest
from pyspark.sql import functions as F

from wattframe.functions.codes import decode_building_variant, map_values, product_block, year_span
from wattframe.functions.geometry import utm_to_lonlat
from wattframe.operators.aggregate import select_aggregate, time_extent
from wattframe.operators.catalog import check_primary_key, find_columns
from wattframe.operators.incremental import backfill_until_gap, calendar_batches, resume_per_key
from wattframe.operators.projection import drop_empty_columns, fill_and_clip, null_tokens, split_by_suffix
from wattframe.operators.reshape import flatten_hierarchy, melt, melt_measure_groups, melt_multilevel, pivot_wide, transpose_sheets
from wattframe.operators.sets import latest_per_key, order_limit, schema_diff, union_distinct
from wattframe.sinks.tables import TableStore, routed_view, write_routed
from wattframe.sources.fetch import fetch_requests
from wattframe.sources.files import scan_json_records, scan_path_tree, scan_xml
from wattframe.sources.grid import flatten_grid
from wattframe.sources.workbooks import scan_workbooks
from wattframe.workers import ship_by_value

# The made-up transport below runs in Python workers, which cannot import this file.
ship_by_value(__name__)


def test_melt_keeps_nulls(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), 1.0, None)], "datetime timestamp_ntz, a double, b double")
    rows = melt(df, ["datetime"], "plant", "value").orderBy("plant").collect()
    assert [(r.plant, r.value) for r in rows] == [("a", 1.0), ("b", None)]


def test_melt_multilevel(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "t int, `unit1|generation` double, `unit1|consumption` double")
    rows = sorted((r.name, r.type, r.value) for r in melt_multilevel(df, ["t"]).collect())
    assert rows == [("unit1", "consumption", 3.0), ("unit1", "generation", 2.0)]


def test_melt_measure_groups_drops_all_null_areas(spark):
    df = spark.createDataFrame(
        [("2024-01-01", 5.0, None, None, None)],
        "date_from string, germany_country_demand_mw double, germany_country_export_limit_mw double, "
        "austria_country_demand_mw double, austria_country_export_limit_mw double",
    )
    out = melt_measure_groups(df, ["demand_mw", "export_limit_mw"], strip_last_token=True).collect()
    assert [(r.area, r.demand_mw, r.export_limit_mw) for r in out] == [("germany", 5.0, None)]


def test_pivot_wide_with_given_keys(spark):
    df = spark.createDataFrame([(1, "DE-FR", 3.0), (1, "FR-DE", 4.0), (2, "DE-FR", 5.0)], "t int, border string, v double")
    rows = pivot_wide(df, ["t"], "border", "v", ["DE-FR", "FR-DE"]).orderBy("t").collect()
    assert [tuple(r) for r in rows] == [(1, 3.0, 4.0), (2, 5.0, None)]


def test_transpose_sheets(spark):
    cells = [("z", 0, 0, "label"), ("z", 0, 1, "2020"), ("z", 0, 2, "2021"), ("z", 0, 3, "note"),
             ("z", 1, 0, "heat"), ("z", 1, 1, "1"), ("z", 1, 2, "2"), ("z", 1, 3, "9"),
             ("z", 2, 0, "heat"), ("z", 2, 1, "7"), ("z", 2, 2, "8"),
             ("z", 3, 0, "power"), ("z", 3, 1, "3")]
    df = spark.createDataFrame(cells, "zone string, row int, col int, value string")
    rows = {r.year: (r.heat, r.power) for r in transpose_sheets(df, ["zone"], 1).collect()}
    assert rows == {2020: ("1", "3"), 2021: ("2", None), None: ("9", None)}


def test_flatten_hierarchy(spark):
    # A made-up storage report: root, one country, one company, one facility.
    doc = {"name": "EU", "children": [{"name": "DE", "children": [{"name": "Co", "children": [{"name": "Site", "Full": 5}]}]}]}
    roots = spark.createDataFrame([(json.dumps(doc),)], "body string").select(
        F.transform_keys(F.from_json("body", "map<string,string>"), lambda k, v: F.lower(k)).alias("node")
    )
    rows = sorted((r.level, r.node["name"], r.parent, r.node.get("full")) for r in flatten_hierarchy(roots, "node", ["country", "company", "location"]).collect())
    assert rows == [("company", "Co", "DE", None), ("country", "DE", "EU", None), ("location", "Site", "Co", "5")]


def test_order_limit_nulls_last(spark):
    df = spark.createDataFrame([("a", None), ("b", 3.0), ("c", 5.0), ("d", 3.0)], "k string, v double")
    rows = order_limit(df, [F.col("v").desc_nulls_last(), F.col("k").asc()], 3).collect()
    assert [r.k for r in rows] == ["c", "b", "d"]


def test_latest_per_key_within_bounds(spark):
    df = spark.createDataFrame(
        [("p", dt.datetime(2024, 1, d), float(d)) for d in (1, 5, 9)], "plant string, t timestamp_ntz, v double"
    )
    row = latest_per_key(df, ["plant"], "t", ["v"], upper=dt.datetime(2024, 1, 9)).first()
    assert (row.t, row.v) == (dt.datetime(2024, 1, 5), 5.0)


def test_union_distinct_and_schema_diff(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, s string")
    b = spark.createDataFrame([(1, "x"), (2, "y")], "id int, s string")
    assert union_distinct(a, b).count() == 2
    c = spark.createDataFrame([(1, 2.0)], "id int, extra double")
    assert sorted(map(tuple, schema_diff(spark, a, c).collect())) == [("extra", "added"), ("s", "removed")]


def test_null_tokens_and_empty_columns(spark):
    df = spark.createDataFrame([("-", "1", None), ("n.a.", "n.e.", None)], "a string, b string, c string")
    cleaned = drop_empty_columns(null_tokens(df))
    assert cleaned.columns == ["b"]
    assert [r.b for r in cleaned.collect()] == ["1", None]


def test_fill_and_clip_keeps_null_when_no_default(spark):
    df = spark.createDataFrame([(-1.0, None), (2.0, 3.0)], "a double, b double")
    rows = fill_and_clip(df, lower={"a": 0.0, "b": 0.0}).collect()
    assert [(r.a, r.b) for r in rows] == [(0.0, None), (2.0, 3.0)]


def test_split_by_suffix(spark):
    df = spark.createDataFrame([(1, 0.1, 0.2, 0.3)], "time int, DE_ON double, DE_OFF double, FR_ON double")
    parts = split_by_suffix(df, "time", {"_ON": "on", "_OFF": "off"})
    assert parts["on"].columns == ["time", "de", "fr"] and parts["off"].columns == ["time", "de"]


def test_map_values(spark):
    df = spark.createDataFrame([("germany",), ("total",), ("XX",)], "c string")
    assert [r[0] for r in df.select(map_values("c")).collect()] == ["DE", "TOTAL", "XX"]


def test_year_span(spark):
    df = spark.createDataFrame([("... 1859",), ("1958 ... 1968",), ("2016 ...",)], "c string")
    got = [tuple(r[0]) for r in df.select(year_span("c")).collect()]
    assert got == [(dt.date(1800, 1, 1), dt.date(1859, 1, 1)), (dt.date(1958, 1, 1), dt.date(1968, 1, 1)), (dt.date(2016, 1, 1), dt.date(2023, 1, 1))]


def test_decode_building_variant(spark):
    std = "TABULA Berechnungsverfahren / Standardrandbedingungen"
    corrected = "TABULA Berechnungsverfahren / korrigiert auf Niveau von Verbrauchswerten"
    df = spark.createDataFrame(
        [("A01", "EFH", "1958 ... 1968", std), ("B12", "MFH", "... 1859", corrected), ("X99", "RH", "2016 ...", std)],
        "v string, cls string, age string, m string",
    )
    got = [tuple(r[0]) for r in df.select(decode_building_variant("v", "cls", "age", "m")).collect()]
    assert got == [
        ("Unsaniert", "Gas", "EFH_1958-1968_Unsaniert_Gas_A"),
        ("Saniert", "Bio", "MFH_... 1859_Saniert_Bio_B"),
        ("Modern", "Strom", "RH_2016 ..._Modern_Strom_A"),
    ]


def test_product_block(spark):
    df = spark.createDataFrame([("NEG_20_24", dt.date(2024, 1, 1), dt.date(2024, 1, 1), 8.0)], "product string, f date, t date, price double")
    row = df.select(product_block("product", "f", "t").alias("b"), "price").first()
    assert row.b.date_from == dt.datetime(2024, 1, 1, 20) and row.b.date_to == dt.datetime(2024, 1, 2, 0)
    assert row.price / row.b.hours == 2.0


def test_utm_to_lonlat(spark):
    df = spark.createDataFrame([(500000.0, 0.0), (500000.0, 5538630.7)], "x double, y double")
    rows = df.select(utm_to_lonlat("x", "y").alias("p")).collect()
    assert rows[0].p.lon == pytest.approx(9.0) and rows[0].p.lat == pytest.approx(0.0, abs=1e-9)
    assert rows[1].p.lon == pytest.approx(9.0) and rows[1].p.lat == pytest.approx(50.0, abs=1e-4)


def _xlsx() -> bytes:
    # A minimal workbook made up for the test: one sheet, a shared string, a number, an inline string.
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="001" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>DATE_FROM</t></si></sst>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="inlineStr"><is><t>x</t></is></c></row><row r="2"><c r="B2"><v>4.5</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_scan_workbooks(spark):
    files = spark.createDataFrame([("book.xlsx", bytearray(_xlsx()))], "path string, content binary")
    rows = sorted(tuple(r) for r in scan_workbooks(files).collect())
    assert rows == [("book.xlsx", "001", 0, 0, "DATE_FROM"), ("book.xlsx", "001", 0, 27, "x"), ("book.xlsx", "001", 1, 1, "4.5")]


def test_flatten_grid(spark):
    fields = spark.createDataFrame([(dt.datetime(2024, 1, 1), 2, [[1.0, None], [3.0, 4.0]])], "start timestamp_ntz, field int, values array<array<double>>")
    coords = spark.createDataFrame([(i, j, 50.0 + i, 8.0 + j) for i in range(2) for j in range(2)], "i int, j int, latitude double, longitude double")
    rows = sorted(tuple(r) for r in flatten_grid(fields, coords).collect())
    assert rows == [(dt.datetime(2024, 1, 1, 2), 50.0, 8.0, 1.0), (dt.datetime(2024, 1, 1, 2), 51.0, 8.0, 3.0), (dt.datetime(2024, 1, 1, 2), 51.0, 9.0, 4.0)]


def _flaky(request, attempt):
    # Made-up transport: 'a' fails once then succeeds, 'b' is not found, 'c' raises.
    if request["url"] == "a":
        return (503, None) if attempt == 1 else (200, "ok")
    if request["url"] == "b":
        return 404, None
    raise ConnectionError("refused")


def test_fetch_retries_server_errors_only(spark):
    reqs = spark.createDataFrame([("a",), ("b",), ("c",)], "url string")
    rows = sorted((r.url, r.attempt, r.status) for r in fetch_requests(reqs, _flaky, max_attempts=2, base_delay=0.0).collect())
    assert rows == [("a", 1, 503), ("a", 2, 200), ("b", 1, 404), ("c", 1, -1), ("c", 2, -1)]


def test_scan_path_tree_skips_archive(spark, scratch_dir):
    for sub in ("House_1", "House_2", "archive/House_3"):
        os.makedirs(f"{scratch_dir}/{sub}", exist_ok=True)
        with open(f"{scratch_dir}/{sub}/load.csv", "w") as fh:
            fh.write("t,v\n")
    rows = scan_path_tree(spark, scratch_dir, "*.csv", exclude="/archive/", parts={"house": r"/House_(\w+)/"}).collect()
    assert sorted(r.house for r in rows) == ["1", "2"]


def test_scan_xml_utf16(spark, scratch_dir):
    # A made-up registry shard in UTF-16LE.
    text = '<?xml version="1.0" encoding="UTF-16"?><Units><Unit><Nr>1</Nr><Name>Ä</Name></Unit><Unit><Nr>2</Nr></Unit></Units>'
    with open(f"{scratch_dir}/units_1.xml", "wb") as fh:
        fh.write(b"\xff\xfe" + text.encode("utf-16-le"))
    rows = sorted((str(r.Nr), r.Name) for r in scan_xml(spark, f"{scratch_dir}/units_1.xml", "Unit", "UTF-16LE").collect())
    assert rows == [("1", "Ä"), ("2", None)]


def test_scan_json_records_envelope(spark, scratch_dir):
    with open(f"{scratch_dir}/prices.json", "w") as fh:
        json.dump({"data": [{"date": "2024-01-01", "price": 1.5}, {"date": "2024-01-02", "price": None}]}, fh)
    rows = scan_json_records(spark, f"{scratch_dir}/prices.json", "struct<date: string, price: double>", key="data").collect()
    assert [(r.date, r.price) for r in rows] == [("2024-01-01", 1.5), ("2024-01-02", None)]


def test_write_routed(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    df = spark.createDataFrame([("bids_daily", 1), ("bids_monthly", 2), ("bids_daily", 3)], "table_name string, v int")
    assert write_routed(store, df, "bids", "table_name") == ["bids_daily", "bids_monthly"]
    routed_view(spark, store, "bids", "table_name", "bids_daily")
    assert sorted(r.v for r in spark.sql("SELECT v FROM bids_daily").collect()) == [1, 3]


def test_calendar_batches(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(1, 11)] + [(dt.date(2024, 2, 1),)], "day date")
    rows = calendar_batches(days, n=8).orderBy("month", "batch").collect()
    assert [len(r.days) for r in rows] == [8, 2, 1]


def test_backfill_until_gap(spark):
    first = dt.date(2024, 1, 10)
    avail = spark.createDataFrame([("x", dt.date(2024, 1, d), first) for d in (9, 8, 6, 5)], "k string, day date, first date")
    rows = sorted(r.day for r in backfill_until_gap(avail, ["k"], "day", "first", "2024-01-01").collect())
    assert rows == [dt.date(2024, 1, 8), dt.date(2024, 1, 9)]


def test_resume_per_key(spark):
    batch = spark.createDataFrame([("u1", dt.datetime(2024, 1, d)) for d in (1, 2, 3)] + [("u2", dt.datetime(2024, 1, 1))], "k string, t timestamp_ntz")
    latest = spark.createDataFrame([("u1", dt.datetime(2024, 1, 1))], "k string, latest timestamp_ntz")
    rows = sorted((r.k, r.t.day) for r in resume_per_key(batch, latest, ["k"], "t", "1 day").collect())
    assert rows == [("u1", 2), ("u1", 3), ("u2", 1)]


def test_time_extent_default(spark):
    empty = spark.createDataFrame([], "t timestamp_ntz")
    row = time_extent(empty, "t", default=dt.datetime(2015, 1, 1)).first()
    assert row.first == dt.datetime(2015, 1, 1) and row.latest == dt.datetime(2015, 1, 1)


def test_select_aggregate_with_limit(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 5.0), ("c", None)], "k string, v double")
    out = select_aggregate(df, ["k"], {"total": ("sum", "v"), "n": ("count", "*")}, [("k", "in", ["a", "c"])])
    assert sorted(map(tuple, out.collect()), key=str) == [("a", 3.0, 2), ("c", None, 1)]
    assert select_aggregate(df, ["k"], {"n": ("count", "*")}, limit=1).count() == 1


def test_check_primary_key_reports(spark):
    df = spark.createDataFrame([("u1",), ("u1",), (None,), ("u2",)], "EinheitMastrNummer string")
    rows = sorted((r.key_value or "", r.n_rows, r.violation) for r in check_primary_key(df, ["MastrNummer", "EinheitMastrNummer"]).collect())
    assert rows == [("", 1, "null"), ("u1", 2, "duplicate")]


def test_find_columns_case_rules(spark):
    df = spark.createDataFrame([], "Laengengrad double, LAT double, latitude double, geometry string, Country string, xland string")
    rows = sorted(r.column_name for r in find_columns(spark, {"t": df}).collect())
    assert rows == ["Country", "Laengengrad", "geometry", "latitude"]


def _always_busy(request, attempt):
    # Made-up transport that is always rate limited.
    return 429, None


def test_fetch_backoff_and_throttle(spark):
    reqs = spark.createDataFrame([("a",)], "url string").coalesce(1)
    start = time.monotonic()
    rows = fetch_requests(reqs, _always_busy, max_attempts=3, backoff="exponential", base_delay=0.2).collect()
    waited = time.monotonic() - start
    assert [r.attempt for r in sorted(rows, key=lambda r: r.attempt)] == [1, 2, 3]
    assert waited >= 0.6  # 0.2 s, then 0.4 s between the three attempts
    two = spark.createDataFrame([("a",), ("b",)], "url string").coalesce(1)
    start = time.monotonic()
    fetch_requests(two, _flaky, max_attempts=1, base_delay=0.0, rate_per_second=4).collect()
    assert time.monotonic() - start >= 0.25
