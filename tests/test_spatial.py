"""Spatial operators against plain-Python versions written differently (winding numbers, recursion)."""

from __future__ import annotations

import math

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wattframe.operators.geo import coverage_hull, point_in_polygon, simplify_vertices
from wattframe.plans import regions as region_plans
from wattframe.plans import weather


# ------------------------------------------------------------ plain-Python geometry
def on_segment(p, a, b, tol=1e-9):
    (px, py), (ax, ay), (bx, by) = p, a, b
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    if abs(cross) > tol * max(math.hypot(bx - ax, by - ay), 1.0):
        return False
    return min(ax, bx) - tol <= px <= max(ax, bx) + tol and min(ay, by) - tol <= py <= max(ay, by) + tol


def winding(p, ring):
    px, py = p
    w = 0
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        side = (bx - ax) * (py - ay) - (px - ax) * (by - ay)
        if ay <= py < by and side > 0:
            w += 1
        elif by <= py < ay and side < 0:
            w -= 1
    return w


def strictly_inside(p, geometry):
    rings = [[(v["x"], v["y"]) for v in ring] for poly in geometry for ring in poly]
    if any(on_segment(p, a, b) for ring in rings for a, b in zip(ring, ring[1:])):
        return False
    for poly in geometry:
        outer = [(v["x"], v["y"]) for v in poly[0]]
        holes = [[(v["x"], v["y"]) for v in ring] for ring in poly[1:]]
        if winding(p, outer) != 0 and all(winding(p, h) == 0 for h in holes):
            return True
    return False


def square(x0, y0, x1, y1):
    x0, y0, x1, y1 = map(float, (x0, y0, x1, y1))
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


GEOM = "array<array<array<struct<x:double,y:double>>>>"


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, data_root) -> str:
    """Spatial jobs are checked on the regular tables and on the odd ones."""
    return f"{data_root}/{request.param}"


def test_point_in_polygon_with_hole_and_edge(spark):
    polys = spark.createDataFrame([("A", [[square(0, 0, 4, 4), square(1, 1, 2, 2)]])], f"nuts_id string, geometry {GEOM}")
    pts = spark.createDataFrame([(3.0, 3.0), (1.5, 1.5), (0.0, 2.0), (4.0, 4.0), (1.0, 1.5)], "longitude double, latitude double")
    got = {(r.longitude, r.latitude) for r in point_in_polygon(pts, polys).collect()}
    assert got == {(3.0, 3.0)}


def test_point_in_polygon_matches_plain_python(spark, data_root):
    folder = f"{data_root}/sf0.1"
    regions_pd = pq.read_table(f"{folder}/regions.parquet").to_pandas()
    cells = weather.cells(spark, folder).select("latitude", "longitude").distinct()
    got = {(r.latitude, r.longitude, r.nuts_id) for r in weather.cell_regions(cells, weather.regions(spark, folder)).collect()}
    want = set()
    for c in cells.collect():
        for reg in regions_pd.itertuples():
            geometry = [[list(ring) for ring in poly] for poly in reg.geometry]
            if strictly_inside((c.longitude, c.latitude), geometry):
                want.add((c.latitude, c.longitude, reg.nuts_id))
    assert got == want


def _dp(points, tol):
    if len(points) <= 2:
        return points
    (ax, ay), (bx, by) = points[0], points[-1]
    best, idx = -1.0, 0
    for i, (px, py) in enumerate(points[1:-1], start=1):
        dx, dy = bx - ax, by - ay
        if dx == 0 and dy == 0:
            d = math.hypot(px - ax, py - ay)
        else:
            t = max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy)))
            d = math.hypot(px - (ax + t * dx), py - (ay + t * dy))
        if d > best:
            best, idx = d, i
    if best > tol:
        return _dp(points[: idx + 1], tol)[:-1] + _dp(points[idx:], tol)
    return [points[0], points[-1]]


def test_simplify_matches_recursive_version(spark, source):
    got = region_plans.region_outline_points(spark, source, 0.01).toPandas()
    regions_pd = pq.read_table(f"{source}/regions.parquet").to_pandas()
    want = []
    for reg in regions_pd.itertuples():
        poly_no = 0
        for poly in reg.geometry:
            rings = [_dp([(v["x"], v["y"]) for v in ring], 0.01) for ring in poly]
            if len(rings[0]) < 4:
                continue
            ring_no = 0
            for ring in rings:
                if len(ring) < 4:
                    continue
                for k, (x, y) in enumerate(ring):
                    want.append((reg.nuts_id, poly_no, ring_no, k, x, y))
                ring_no += 1
            poly_no += 1
    got_rows = sorted(map(tuple, got[["nuts_id", "polygon_no", "ring_no", "vertex_no", "x", "y"]].itertuples(index=False)))
    assert got_rows == sorted(want)


def test_simplify_drops_small_rings(spark):
    tiny = [{"x": 0.0, "y": 0.0}, {"x": 0.001, "y": 0.0}, {"x": 0.001, "y": 0.001}, {"x": 0.0, "y": 0.0}]
    df = spark.createDataFrame([("A", [[square(0, 0, 1, 1), tiny]])], f"nuts_id string, geometry {GEOM}")
    out = simplify_vertices(df, "nuts_id", 0.01).collect()
    assert {r.ring_no for r in out} == {0}
    assert len(out) == 5


def _area(ring):
    return 0.5 * sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))


def test_centroid_square_with_hole(spark):
    geometry = [[square(0, 0, 4, 4), square(0, 0, 2, 2)]]
    df = spark.createDataFrame([("A", geometry)], f"nuts_id string, geometry {GEOM}")
    from wattframe.operators.geo import region_centroids

    row = region_centroids(df).first()
    # L-shape: 16 - 4 = 12; centroid ((16*2 - 4*1) / 12, same)
    assert row.longitude == pytest.approx(28 / 12)
    assert row.latitude == pytest.approx(28 / 12)


def test_centroids_match_sampling(spark, source):
    nuts = region_plans.nuts_table(spark, source).filter("levl_code = 0").collect()
    for reg in nuts:
        total = sx = sy = 0.0
        for poly in reg.geometry:
            for i, ring in enumerate(poly):
                pts = [(v["x"], v["y"]) for v in ring]
                a = _area(pts)
                cx = sum((p[0] + q[0]) * (p[0] * q[1] - q[0] * p[1]) for p, q in zip(pts, pts[1:])) / (6 * a)
                cy = sum((p[1] + q[1]) * (p[0] * q[1] - q[0] * p[1]) for p, q in zip(pts, pts[1:])) / (6 * a)
                w = abs(a) if i == 0 else -abs(a)
                total += w
                sx += w * cx
                sy += w * cy
        assert reg.longitude == pytest.approx(sx / total)
        assert reg.latitude == pytest.approx(sy / total)


def _cross(o, a, b):
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def _inside_or_on(ring, x, y):
    """Even-odd rule, with the outline itself inside."""
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if abs(_cross((ax, ay), (bx, by), (x, y))) < 1e-9 and min(ax, bx) - 1e-9 <= x <= max(ax, bx) + 1e-9 and min(ay, by) - 1e-9 <= y <= max(ay, by) + 1e-9:
            return True
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            inside = not inside
    return inside


def _hull_ring(spark, points, ratio):
    frame = spark.createDataFrame([("k", float(x), float(y)) for x, y in points], "dataset string, x double, y double")
    return [(v.x, v.y) for v in coverage_hull(frame, ["dataset"], ratio=ratio).first().hull]


def test_hull_follows_a_bay(spark):
    # A square of 6 x 6 cells with a bay 2 wide and 4 deep, open to the top.
    points = [(x, y) for x in range(7) for y in range(7) if not (2 < x < 5 and y > 2)]
    narrow = _hull_ring(spark, points, 0.0)
    assert narrow[0] == narrow[-1] and set(narrow) <= set(points)
    # The bay's edge of length 3 is worn away at its mouth; diagonals of length 1.4 too, where they are outline.
    assert not _inside_or_on(narrow, 3.5, 5.5) and all(_inside_or_on(narrow, x, y) for x, y in points)
    convex = _hull_ring(spark, points, 1.0)
    assert {(0, 0), (6, 0), (6, 6), (0, 6)} <= set(convex)
    assert all(x in (0, 6) or y in (0, 6) for x, y in convex) and _inside_or_on(convex, 3.5, 5.5)


def test_weather_hull_holds_every_cell(spark, data_root):
    folder = f"{data_root}/sf0.1"
    ring = [(v.x, v.y) for v in weather.weather_coverage_hull(spark, folder).first().hull]
    points = pd.read_parquet(f"{folder}/weather_cells.parquet", columns=["longitude", "latitude"]).round(2).drop_duplicates()
    cells = set(zip(points.longitude, points.latitude))
    assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 and set(ring) <= cells
    assert all(_inside_or_on(ring, x, y) for x, y in cells)


def test_hull_of_collinear_points(spark):
    pts = spark.createDataFrame([("d", float(i), float(i)) for i in range(3)], "dataset string, x double, y double")
    hull = coverage_hull(pts, ["dataset"]).first().hull
    assert [(v.x, v.y) for v in hull] == [(0.0, 0.0), (1.0, 1.0), (2.0, 2.0), (0.0, 0.0)]


def test_regional_weather_matches_plain_python(spark, source):
    got = weather.load_regional_weather(spark, source).toPandas()
    cells = weather.cells(spark, source).toPandas()
    regions_pd = pq.read_table(f"{source}/regions.parquet").to_pandas()
    level3 = regions_pd[regions_pd.levl_code == 3].sort_values("nuts_id")
    zone = {}
    for lat, lon in cells[["latitude", "longitude"]].drop_duplicates().itertuples(index=False):
        zone[(lat, lon)] = next(
            (r.nuts_id for r in level3.itertuples() if strictly_inside((lon, lat), [[list(x) for x in p] for p in r.geometry])), "x"
        )
    cells["nuts"] = [zone[(a, b)] for a, b in zip(cells.latitude, cells.longitude)]
    cells = cells[cells.nuts != "x"]
    want = cells.groupby(["time", "nuts"], as_index=False)[["temp_air", "ghi", "wind_speed", "precipitation"]].mean()
    merged = want.merge(got, on=["time", "nuts"], suffixes=("_w", "_g"))
    assert len(merged) == len(want) == len(got)
    for c in ("temp_air", "ghi", "wind_speed", "precipitation"):
        assert (merged[f"{c}_w"] - merged[f"{c}_g"]).abs().max() < 1e-9


def test_regional_temperature_from_cells(spark, source):
    got = weather.regional_temperature(spark, source).toPandas().set_index("time").temp_air
    cells = weather.cells(spark, source).toPandas()
    de = pq.read_table(f"{source}/regions.parquet").to_pandas().set_index("nuts_id").loc["DE"].geometry
    geometry = [[list(r) for r in p] for p in de]
    inside = {(a, b) for a, b in cells[["latitude", "longitude"]].drop_duplicates().itertuples(index=False)
              if strictly_inside((b, a), geometry)}
    sel = cells[[(a, b) in inside for a, b in zip(cells.latitude, cells.longitude)]]
    hourly = sel.groupby("time").temp_air.mean() - 273.15
    daily = hourly.groupby(hourly.index.floor("D")).mean()
    assert len(daily) == len(got)
    assert (daily.sort_index().values - got.sort_index().values).__abs__().max() < 1e-9


def test_postcodes_with_centroids(spark, source):
    got = region_plans.load_regions(spark, source).toPandas()
    content = pq.read_table(f"{source}/landed_files.parquet").to_pandas().set_index("path").loc["landing/regions/postcodes.csv"].content
    lines = [ln for ln in content.decode("latin-1").split("\r\n")[1:] if ln.strip()]
    codes = [tuple(f.replace("'", "").strip() for f in ln.split(";")) for ln in lines]
    assert sorted(zip(got.code, got.nuts3)) == sorted(codes)
    assert (got.nuts2 == got.nuts3.str[:4]).all() and (got.nuts1 == got.nuts3.str[:3]).all()
    level3 = set(pq.read_table(f"{source}/regions.parquet").to_pandas().query("levl_code == 3").nuts_id)
    missing = got[~got.nuts3.isin(level3)]
    assert missing.longitude.isna().all() and not got[got.nuts3.isin(level3)].longitude.isna().any()


def test_point_join_has_no_cartesian_product(spark, sf001):
    cells = weather.cells(spark, sf001).select("latitude", "longitude").distinct()
    plan = weather.cell_regions(cells, weather.regions(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
