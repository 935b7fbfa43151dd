"""Publisher loaders on small archives, text files and workbooks made up by the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from wattframe.plans import publishers
from wattframe.sources.workbooks import scan_workbooks
from xlsx import build_xlsx


def _zip(members: dict[str, str]) -> bytearray:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return bytearray(buf.getvalue())


def test_grid_frequency_both_layouts(spark):
    # Made-up measurement files: one archive with one member, one with two.
    single = _zip({"2010.csv": "01.01.2010 00:00:00;50,012\n01.01.2010 00:00:01;49,998\n"})
    multi = _zip({
        "a.csv": "2013/10/27,01:59:59,50.001\n2013/10/27,2A:00:00,50.002\n",
        "b.csv": "2013/11/01,00:00:00,Frequ,49.990\n",
    })
    files = spark.createDataFrame([("f2010.zip", single), ("f2013.zip", multi)], "path string, content binary")
    rows = sorted(publishers.grid_frequency(files).collect(), key=lambda r: (r.frequency))
    got = [(r.date_time, r.frequency) for r in rows]
    assert got == [
        (dt.datetime(2013, 11, 1, 0, 0), 49.99),
        (dt.datetime(2010, 1, 1, 0, 0, 1), 49.998),
        (dt.datetime(2013, 10, 27, 1, 59, 59), 50.001),
        (None, 50.002),
        (dt.datetime(2010, 1, 1, 0, 0), 50.012),
    ]


def test_synthetic_profiles(spark):
    # A made-up profile file: two preamble lines, then the header at line 2.
    text = "synPRO profile\ncomment\nYYYYMMDD;hhmmss;unixtimestamp;P_el;\n20240101;000000;1704067200;0.5;\n20240101;001500;1704068100;0.7;\n"
    files = spark.createDataFrame([("el_family.dat", bytearray(text.encode("latin-1")))], "path string, content binary")
    rows = sorted(tuple(r) for r in publishers.synthetic_profiles(files, {"el_family.dat": 2}, {"el_family.dat": "electric_family"}).collect())
    assert rows == [
        ("electric_family", dt.datetime(2024, 1, 1, 0, 0), "P_el", 0.5),
        ("electric_family", dt.datetime(2024, 1, 1, 0, 15), "P_el", 0.7),
    ]


def test_appliance_loads(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/CLEAN_REFIT", exist_ok=True)
    # Made-up appliance readings for two houses.
    for house, value in (("House_1", 10), ("House_2", 20)):
        with open(f"{scratch_dir}/CLEAN_REFIT/{house}.csv", "w") as fh:
            fh.write("Time,Unix,Aggregate,Appliance1\n")
            fh.write(f"2014-01-01 00:00:00,1388534400,{value},{value / 2}\n")
    rows = sorted(tuple(r) for r in publishers.appliance_loads(spark, scratch_dir, ["Aggregate", "Appliance1"]).collect())
    assert rows == [(dt.datetime(2014, 1, 1), 10.0, 5.0, "House_1"), (dt.datetime(2014, 1, 1), 20.0, 10.0, "House_2")]


def test_national_capacity(spark):
    text = 'technology,country,year,capacity\nWind,DE,2019,"61357"\nSolar,DE,2019,\n'
    files = spark.createDataFrame([("cap.csv", bytearray(text.encode()))], "path string, content binary")
    rows = sorted(tuple(r) for r in publishers.national_capacity(files).collect())
    assert rows == [("Solar", "DE", 2019.0, None), ("Wind", "DE", 2019.0, 61357.0)]


def test_tender_results(spark):
    # A made-up tender result sheet: one product, two areas, placeholder text.
    book = build_xlsx({"001": [
        ["DATE_FROM", "DATE_TO", "PRODUCTNAME", "GERMANY_DEMAND_[MW]", "GERMANY_SETTLEMENTCAPACITY_PRICE_[EUR/MW]",
         "GERMANY_DEFICIT(-)_SURPLUS(+)_[MW]", "AUSTRIA_DEMAND_[MW]", "AUSTRIA_SETTLEMENTCAPACITY_PRICE_[EUR/MW]"],
        ["01.01.2024", "01.01.2024", "NEGPOS_00_04", 500, 8.5, "-", "n.a.", "n.e."],
    ]})
    cells = scan_workbooks(spark.createDataFrame([("r.xlsx", bytearray(book))], "path string, content binary"))
    rows = publishers.tender_results(cells).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row.area, row.demand_mw, row.settlementcapacity_price_eur_mw, row.deficit_surplus_mw) == ("DE", 500.0, 8.5, None)
    assert row.date_from == dt.datetime(2024, 1, 1, 0) and row.date_to == dt.datetime(2024, 1, 1, 4)


def test_energy_balances(spark):
    # A made-up balance workbook: a skipped index sheet and one data sheet with a repeated label.
    book = build_xlsx({
        "index": [["contents"]],
        "RES_hh_tes": [["label", 2020, 2021, "note"], ["Heat", 1, 2, "x"], ["Heat", 7, 8, None], ["Power", 3, 4, None]],
    })
    files = spark.createDataFrame([("DE/JRC-IDEES-2021_Residential_DE.xlsx", bytearray(book))], "path string, content binary")
    rows = {(r.table_name, r.zone, r.year): dict(r.indicators) for r in publishers.energy_balances(scan_workbooks(files)).collect()}
    assert rows[("residential_res_hh_tes", "DE", 2020)] == {"Heat": "1", "Power": "3"}
    assert rows[("residential_res_hh_tes", "DE", 2021)] == {"Heat": "2", "Power": "4"}
    assert rows[("residential_res_hh_tes", "DE", None)] == {"Heat": "x"}


def test_building_typology_fills_merged_cells(spark):
    # A made-up typology sheet: the table starts at column 51, row 14; merged cells are empty below their first row.
    std = "TABULA Berechnungsverfahren / Standardrandbedingungen"
    pad = [None] * 51
    row1 = pad + [std, "EFH_A", "EFH", "EFH_A", "K1", "1958 ... 1968", "A01", "H1"] + [1.0] * 16
    row2 = pad + [None, None, None, None, "K2", None, "A12", "H2"] + [2.0] * 16
    titles = pad + ["Method", "Variant class", "Type class", "Type", "Key", "Age", "Variant", "Heating"] + [f"Value {i} (kWh)" for i in range(16)]
    sheet = [["title"]] + [[None]] * 12 + [titles, row1, row2]
    book = build_xlsx({"DE Tables & Charts": sheet})
    cells = scan_workbooks(spark.createDataFrame([("t.xlsx", bytearray(book))], "path string, content binary"))
    rows = publishers.building_typology(cells).orderBy("Key").collect()
    assert [r.type_id for r in rows] == ["EFH_1958-1968_Unsaniert_Gas_A", "EFH_1958-1968_Saniert_Bio_A"]
    assert rows[1]["year_from"] == dt.date(1958, 1, 1) and rows[1]["year_to"] == dt.date(1968, 1, 1)
