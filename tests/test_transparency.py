"""Transparency-platform and car-park files, all made up for the tests."""

from __future__ import annotations

import datetime as dt

from wattframe.plans import parking, transparency
from wattframe.sinks.tables import TableStore

DAY = "2024-10-27"  # clocks go back: 02:00 comes twice and the offset tells which


def _folder(spark, scratch_dir, files: dict[str, str]) -> str:
    start = dt.datetime(2024, 11, 1, tzinfo=dt.UTC)
    rows = [(path, body, start + dt.timedelta(hours=i)) for i, (path, body) in enumerate(files.items())]
    spark.createDataFrame(rows, "path string, body string, fetched_at timestamp").write.parquet(f"{scratch_dir}/provider_texts.parquet")
    return scratch_dir


FILES = {
    "transparency/query_load/AT/1.csv": f",Actual Load\n{DAY} 01:00:00+02:00,100\n{DAY} 02:00:00+02:00,110\n{DAY} 02:00:00+01:00,\n{DAY} 03:00:00+01:00,130\n",
    # A revision that brings one hour again.
    "transparency/query_load/AT/1r.csv": f",Actual Load\n{DAY} 01:00:00+02:00,101\n",
    "transparency/query_generation/AT/1.csv": ",\"('Solar', 'Actual Aggregated')\",\"('Solar', 'Actual Consumption')\",\"('Wind Onshore', 'Actual Aggregated')\",\"('Fossil Oil', 'Actual Aggregated')\"\n"
    f"{DAY} 01:00:00+02:00,10,2,5,70\n{DAY} 02:00:00+02:00,,3,,70\n{DAY} 09:00:00+01:00,1,1,1,1\n",
    "transparency/query_generation/CH/1.csv": f",\"('Nuclear', 'Actual Aggregated')\"\n{DAY} 01:00:00+02:00,7\n",
    "transparency/query_load/CH/1.csv": f",Actual Load\n{DAY} 01:00:00+02:00,50\n",
    "transparency/query_day_ahead_prices/AT/1.csv": f",0\n{DAY} 00:00:00+02:00,99\n{DAY} 02:00:00+02:00,-5.5\n{DAY} 02:00:00+01:00,\n{DAY} 03:00:00+01:00,10.5\n",
    "transparency/query_per_plant/FR/1.csv": f"name,\"Plant A, Block 1\",\"Plant A, Block 1\"\ntype,Actual Aggregated,Actual Consumption\n{DAY} 01:00:00+02:00,30,4\n",
    "transparency/query_installed_generation_capacity_per_unit/AT/1.csv": ",Name,Production Type,Voltage Connection Level [kV],Installed Capacity [MW]\n11W,\"A, 1\",Nuclear,220,10.5\n",
    "transparency/powersystemdata/EU/1.csv": "eic_code,name,company,country,capacity,energy_source,technology,lon,lat\n,\"A, 1\",X AG,AT,1.5,Gas,Turbine,,\n",
    "operators/other/1.csv": "not;for;this",
}


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 10, 27, hour)


def test_all_header_forms_load_and_revisions_win(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    rows = transparency.load_electricity_transparency(spark, _folder(spark, scratch_dir, FILES), store)
    got = {(r.table_name, r.country, r.timestamp.astimezone(dt.UTC).replace(tzinfo=None) if r.timestamp.tzinfo else r.timestamp, r.series, r.type): r.value for r in rows.collect()}
    shift = next(key[2] for key in got if key[0] == "query_per_plant") - dt.datetime(2024, 10, 26, 23)
    got = {(table, zone, (time - shift).strftime("%d %H"), series, kind): value for (table, zone, time, series, kind), value in got.items()}
    load = {key[2]: value for key, value in got.items() if key[:2] == ("query_load", "AT")}
    assert load == {"26 23": 101.0, "27 00": 110.0, "27 01": None, "27 02": 130.0}
    solar = {key[2]: value for key, value in got.items() if key[3] == "solar"}
    assert solar == {"26 23": 8.0, "27 00": -3.0, "27 08": 0.0}
    assert got["query_per_plant", "FR", "26 23", "Plant A, Block 1", "Actual Consumption"] == 4.0
    assert got["query_day_ahead_prices", "AT", "27 02", "value", None] == 10.5
    assert len(got) == 4 + 1 + 9 + 1 + 4 + 2

    assert set(store.tables()) >= {"query_load", "query_generation", "query_day_ahead_prices", "query_per_plant", "plants", *transparency.UNIT_TABLES}
    assert store.read("query_load").count() == 5
    unit = store.read(transparency.UNIT_TABLES[0]).first()
    assert (unit.eic_code, unit.name, unit.production_type, unit.voltage_kv, unit.capacity_mw) == ("11W", "A, 1", "Nuclear", 220.0, 10.5)
    plant = store.read(transparency.UNIT_TABLES[1]).first()
    assert (plant.eic_code, plant.name, plant.capacity, plant.lon) == (None, "A, 1", 1.5, None)


def test_residual_load(spark, scratch_dir):
    rows = transparency.residual_load(spark, _folder(spark, scratch_dir, FILES)).selectExpr("date_format(timestamp, 'dd HH') at", "*").collect()
    got = {(row.country, row["at"]): (row.load, row.renewables, row.residual_load) for row in rows}
    assert got == {
        ("AT", "26 23"): (101.0, 13.0, 88.0),
        ("AT", "27 00"): (110.0, -3.0, 113.0),
        ("AT", "27 01"): (None, None, None),
        ("AT", "27 02"): (130.0, None, None),
        ("CH", "26 23"): (50.0, None, None),
    }


def test_day_ahead_price_by_utc_day(spark, scratch_dir):
    folder = _folder(spark, scratch_dir, FILES)
    days = {r.day: r.price for r in transparency.day_ahead_price(spark, folder).selectExpr("date_format(time, 'dd') day", "price").collect()}
    assert days == {"26": 99.0, "27": 2.5}
    late = transparency.day_ahead_price(spark, folder, start="2024-10-27 02:00:00", end="2024-10-27 02:00:00").collect()
    assert [row.price for row in late] == [10.5]


def test_free_parking(spark, scratch_dir):
    shot = '{"last_updated": "2024-01-01T%s", "lots": [{"id": "north-1", "free": %s, "total": 50, "state": "open"}, {"id": "south", "free": 1, "total": 9, "state": "open"}]}'
    files = {"parking/a.json": shot % ("08:05:00", "10"), "parking/b.json": shot % ("08:35:00", "20"), "parking/c.json": shot % ("08:35:00", "30"), "parking/d.json": shot % ("09:05:00", "null"), "parking/e.json": "broken"}
    rows = parking.free_parking(spark, _folder(spark, scratch_dir, files), prefix="north").selectExpr("date_format(time, 'HH') hour", "*").collect()
    assert sorted((row.hour, row.metric, row.free) for row in rows) == [("08", "north-1", 20.0), ("09", "north-1", None)]
