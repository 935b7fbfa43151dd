"""Planar geometry as Column expressions over nested vertex arrays.

A geometry is ``array<array<array<struct<x,y>>>>``: polygons, their rings (the
first outer, the rest holes) and closed vertex lists. Everything here is built
from Spark's higher-order functions (``zip_with``, ``aggregate``, ``exists``),
so it runs inside generated code with no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance (in coordinate units) within which a point counts as lying on an edge.
EDGE_TOLERANCE = 1e-9


def _edges(ring: str) -> str:
    """SQL: the ring's edges as structs (ax, ay, bx, by)."""
    return (
        f"zip_with(slice({ring}, 1, size({ring}) - 1), slice({ring}, 2, size({ring}) - 1), "
        f"(va, vb) -> named_struct('ax', va.x, 'ay', va.y, 'bx', vb.x, 'by', vb.y))"
    )


def _crossings(ring: str, px: str, py: str) -> str:
    """SQL: edges crossed by a ray from the point towards +x (even-odd rule)."""
    return (
        f"aggregate({_edges(ring)}, 0, (acc, e) -> acc + CASE WHEN ((e.ay > {py}) <> (e.by > {py})) AND "
        f"({px} < (e.bx - e.ax) * ({py} - e.ay) / (e.by - e.ay) + e.ax) THEN 1 ELSE 0 END)"
    )


def _on_edge(ring: str, px: str, py: str, tol: float) -> str:
    """SQL: the point lies on one of the ring's edges (within ``tol``)."""
    return (
        f"exists({_edges(ring)}, e -> "
        f"abs((e.bx - e.ax) * ({py} - e.ay) - (e.by - e.ay) * ({px} - e.ax)) <= {tol} * greatest(sqrt(pow(e.bx - e.ax, 2) + pow(e.by - e.ay, 2)), 1.0) "
        f"AND {px} BETWEEN least(e.ax, e.bx) - {tol} AND greatest(e.ax, e.bx) + {tol} "
        f"AND {py} BETWEEN least(e.ay, e.by) - {tol} AND greatest(e.ay, e.by) + {tol})"
    )


def strictly_within_sql(geometry: str, px: str, py: str, tol: float = EDGE_TOLERANCE) -> str:
    """SQL: point strictly inside the multipolygon: inside an outer ring, in no hole, on no edge."""
    on_boundary = f"exists({geometry}, poly -> exists(poly, ring -> {_on_edge('ring', px, py, tol)}))"
    inside = (
        f"exists({geometry}, poly -> ({_crossings('poly[0]', px, py)}) % 2 = 1 AND "
        f"NOT exists(slice(poly, 2, greatest(size(poly) - 1, 0)), hole -> ({_crossings('hole', px, py)}) % 2 = 1))"
    )
    return f"(NOT {on_boundary} AND {inside})"


def strictly_within(geometry: str, px: str, py: str, tol: float = EDGE_TOLERANCE) -> Column:
    return F.expr(strictly_within_sql(geometry, px, py, tol))


def edge_near_box_sql(geometry: str, x0: str, y0: str, width: str) -> str:
    """SQL: an edge of the multipolygon may touch the square; never false where one does."""
    return (
        f"exists({geometry}, poly -> exists(poly, ring -> exists({_edges('ring')}, e -> "
        f"least(e.ax, e.bx) <= {x0} + {width} AND greatest(e.ax, e.bx) >= {x0} AND "
        f"least(e.ay, e.by) <= {y0} + {width} AND greatest(e.ay, e.by) >= {y0})))"
    )


def _ring_moments(ring: str) -> str:
    """SQL: twice the signed area and the first moments (×6) of one ring."""
    cross = "(e.ax * e.by - e.bx * e.ay)"
    return (
        f"aggregate({_edges(ring)}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), "
        f"(acc, e) -> named_struct('a', acc.a + {cross}, 'mx', acc.mx + (e.ax + e.bx) * {cross}, "
        f"'my', acc.my + (e.ay + e.by) * {cross}))"
    )


def centroid(geometry: str) -> Column:
    """Centroid as struct(x, y) of a geometry column (null area gives null)."""
    sums = (
        f"aggregate(flatten(transform({geometry}, poly -> transform(poly, (ring, i) -> "
        f"named_struct('w', CASE WHEN i = 0 THEN 1D ELSE -1D END, 'm', {_ring_moments('ring')})))), "
        f"named_struct('area', 0D, 'sx', 0D, 'sy', 0D), (acc, r) -> named_struct("
        f"'area', acc.area + r.w * abs(r.m.a) / 2, "
        f"'sx', acc.sx + r.w * signum(r.m.a) * r.m.mx / 6, "
        f"'sy', acc.sy + r.w * signum(r.m.a) * r.m.my / 6))"
    )
    s = F.expr(sums)
    area = s["area"]
    return F.struct(
        F.when(area != 0, s["sx"] / area).alias("x"),
        F.when(area != 0, s["sy"] / area).alias("y"),
    )


def bounding_box(geometry: str) -> Column:
    """struct(xmin, ymin, xmax, ymax) over all vertices."""
    verts = F.flatten(F.flatten(F.col(geometry)))
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"), F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax")
    )


def as_multipolygon(geometry_type: str, coordinates_json: str) -> Column:
    """GeoJSON coordinates text to the nested vertex layout; a Polygon becomes one polygon."""
    poly_schema = "array<array<array<double>>>"
    multi_schema = "array<array<array<array<double>>>>"
    polys = F.when(
        F.col(geometry_type) == "Polygon", F.array(F.from_json(F.col(coordinates_json), poly_schema))
    ).otherwise(F.from_json(F.col(coordinates_json), multi_schema))
    return F.transform(
        polys,
        lambda poly: F.transform(
            poly, lambda ring: F.transform(ring, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))
        ),
    )


# Ellipsoid of ETRS89 (GRS 1980): semi-major axis in metres and flattening.
GRS80 = (6378137.0, 1 / 298.257222101)
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0


def utm_to_lonlat(x, y, zone: int = 32, ellipsoid: tuple[float, float] = GRS80) -> Column:
    """Inverse transverse Mercator (UTM, northern hemisphere) as struct(lon, lat) in degrees.

    The series expansion of the inverse projection (Snyder, Map Projections — A
    Working Manual, 1987) written as column arithmetic, so reprojection runs in
    generated code. Zone 32 with GRS80 is EPSG:25832.
    """
    a, f = ellipsoid
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    lon0 = math.radians((zone - 1) * 6 - 180 + 3)
    xc = (F.col(x) if isinstance(x, str) else x) - F.lit(UTM_FALSE_EASTING)
    yc = F.col(y) if isinstance(y, str) else y
    mu = (yc / UTM_SCALE) / F.lit(a * (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256))
    phi1 = (
        mu
        + F.lit(3 * e1 / 2 - 27 * e1**3 / 32) * F.sin(2 * mu)
        + F.lit(21 * e1**2 / 16 - 55 * e1**4 / 32) * F.sin(4 * mu)
        + F.lit(151 * e1**3 / 96) * F.sin(6 * mu)
        + F.lit(1097 * e1**4 / 512) * F.sin(8 * mu)
    )
    sin1, cos1, tan1 = F.sin(phi1), F.cos(phi1), F.tan(phi1)
    c1 = F.lit(ep2) * cos1 * cos1
    t1 = tan1 * tan1
    n1 = F.lit(a) / F.sqrt(1 - F.lit(e2) * sin1 * sin1)
    r1 = F.lit(a * (1 - e2)) / F.pow(1 - F.lit(e2) * sin1 * sin1, 1.5)
    d = xc / (n1 * UTM_SCALE)
    lat = phi1 - (n1 * tan1 / r1) * (
        d * d / 2
        - (5 + 3 * t1 + 10 * c1 - 4 * c1 * c1 - 9 * ep2) * F.pow(d, 4) / 24
        + (61 + 90 * t1 + 298 * c1 + 45 * t1 * t1 - 252 * ep2 - 3 * c1 * c1) * F.pow(d, 6) / 720
    )
    lon = F.lit(lon0) + (
        d - (1 + 2 * t1 + c1) * F.pow(d, 3) / 6
        + (5 - 2 * c1 + 28 * t1 - 3 * c1 * c1 + 8 * ep2 + 24 * t1 * t1) * F.pow(d, 5) / 120
    ) / cos1
    return F.struct(F.degrees(lon).alias("lon"), F.degrees(lat).alias("lat"))


def reproject_geometry(geometry: str, zone: int = 32) -> Column:
    """Every vertex of a nested geometry from UTM metres to (lon, lat) degrees."""
    return F.transform(
        F.col(geometry),
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(
                ring, lambda v: (lambda p: F.struct(p["lon"].alias("x"), p["lat"].alias("y")))(utm_to_lonlat(v["x"], v["y"], zone))
            ),
        ),
    )
