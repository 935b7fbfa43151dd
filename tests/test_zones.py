"""Zones of many crowded points, heat demand per region and the weather zone map. Small inputs are made up for the tests."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from wattframe.operators.geo import locate_points, point_in_polygon
from wattframe.plans import weather
from wattframe.sinks.tables import TableStore

GEOMETRY = "array<array<array<struct<x:double,y:double>>>>"


def square(x0, y0, x1, y1):
    return [(float(x), float(y)) for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]


def test_crowded_points_get_the_zones_of_exact_tests(spark, data_root):
    draw = random.Random(1)
    points = [(i, draw.gauss(10, 0.2), draw.gauss(50, 0.2)) for i in range(2000)] + [(i, draw.uniform(-5, 25), draw.uniform(40, 60)) for i in range(2000, 2600)]
    points += [(9000, None, 50.0), (9001, 10.0, None), (9002, 10.0, 50.0), (9002, 10.0, 50.0)]
    frame = spark.createDataFrame(points, "id long, longitude double, latitude double")
    level3 = weather.regions(spark, f"{data_root}/sf0.01").filter("levl_code = 3").select("nuts_id", "geometry")
    found = locate_points(frame, level3, "nuts_id", cell_points=20)
    assert found.columns == ["id", "longitude", "latitude", "nuts_id"] and found.count() == len(points)
    exact = point_in_polygon(frame.distinct(), level3).groupBy("id").agg(F.min("nuts_id").alias("zone"))
    exact = {row.id: row.zone for row in exact.collect()}
    assert {row.id: row.nuts_id for row in found.collect()} == {i: exact.get(i, "x") for i, *_ in points}
    assert len(set(exact.values())) > 5


def test_holes_edges_and_overlaps(spark):
    zones = [("B", [[square(0, 0, 4, 4), square(1, 1, 2, 2)]]), ("A", [[square(3, 3, 6, 6)]])]
    polygons = spark.createDataFrame(zones, f"zone string, geometry {GEOMETRY}")
    points = {(0.5, 0.5): "B", (1.5, 1.5): "x", (3.5, 3.5): "A", (4.0, 2.0): "x", (5.0, 5.0): "A", (9.0, 9.0): "x", (2.5, 0.001): "B"}
    frame = spark.createDataFrame(list(points), "longitude double, latitude double")
    for cell_points in (1, 10_000):
        assert {(r.longitude, r.latitude): r.zone for r in locate_points(frame, polygons, "zone", cell_points=cell_points).collect()} == points


def test_one_crowded_tile_is_cut_into_many_cells(spark):
    """Points that crowd within one degree are dealt to many small cells."""
    points = spark.range(100_000).select((F.rand(1) + 7).alias("longitude"), (F.rand(2) + 51).alias("latitude"))
    polygons = spark.createDataFrame([("A", [[square(6.5, 50.5, 7.5, 53)]]), ("B", [[square(7.5, 50.5, 9, 53)]])], f"zone string, geometry {GEOMETRY}")
    found = {row.zone: row["count"] for row in locate_points(points, polygons, "zone", cell_points=500).groupBy("zone").count().collect()}
    assert set(found) == {"A", "B"} and sum(found.values()) == 100_000 and abs(found["A"] - 50_000) < 2_000


def test_zone_map_overlays_in_order_and_places_only_new_cells(spark, scratch_dir):
    def folder(name, cells):
        spark.createDataFrame(cells, "latitude double, longitude double").write.parquet(f"{scratch_dir}/{name}/weather_cells.parquet")
        regions = [("DE1", 3, [[square(6.0, 50, 8, 55)]])]
        spark.createDataFrame(regions, f"nuts_id string, levl_code int, geometry {GEOMETRY}").write.parquet(f"{scratch_dir}/{name}/regions.parquet")
        return f"{scratch_dir}/{name}"

    store = TableStore(spark, f"{scratch_dir}/store")
    # Land, outside all, first sea area over land, both areas, on the first area's edge.
    cells = [(51.000001, 7.0), (10.0, 10.0), (54.3, 6.5), (55.5, 7.0), (54.05, 5.0), (51.0, 7.0)]
    zones = {(r.latitude, r.longitude): r.zone for r in weather.weather_zone_map(spark, folder("one", cells), store).collect()}
    assert zones == {(51.0, 7.0): "DE1", (10.0, 10.0): "0", (54.3, 6.5): "100000", (55.5, 7.0): "100001", (54.05, 5.0): "0"}
    files = set(store.read("weather_zones").inputFiles())
    more = weather.weather_zone_map(spark, folder("two", [*cells, (52.0, 7.0)]), store)
    assert more.count() == 6 and files < set(more.inputFiles())
    assert weather.weather_zone_map(spark, f"{scratch_dir}/two", store).count() == 6


def heat_file(spark, folder, features):
    """One made-up file of equal square buildings inside one region."""
    ring = "[[[500000,5500000],[500010,5500000],[500010,5500010],[500000,5500010],[500000,5500000]]]"
    one = '{"type":"Feature","properties":{"objectid":%d,"nutzung":"Wohnen","wb_mwh":2.0,"flaeche_m2":100.0},"geometry":{"type":"Polygon","coordinates":' + ring + "}}"
    crs = '{"type":"name","properties":{"name":"urn:ogc:def:crs:EPSG::25832"}}'
    body = f'{{"type":"FeatureCollection","crs":{crs},"features":[{",".join(one % i for i in range(features))}]}}'.encode()
    files = spark.createDataFrame([("landing/heat/large.geojson", body, len(body))], "path string, content binary, size long")
    files.write.parquet(f"{folder}/landed_files.parquet")
