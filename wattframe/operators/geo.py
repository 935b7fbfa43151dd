"""Spatial jobs over tables of geometries: tile joins, zones, centroids, simplification, hulls.

Points are joined to polygons by an equi-join on grid tiles: each polygon is
listed once per tile its bounding box touches, each point carries its own tile,
and only pairs sharing a tile are tested exactly. There is no nested-loop or
Cartesian join, and each distinct point is tested once, not once per time step.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.functions.geometry import bounding_box, centroid, edge_near_box_sql, strictly_within_sql
from wattframe.workers import ship_by_value

ship_by_value(__name__)


def tile_grid(polygons: DataFrame, geometry: str = "geometry", step: float = 1.0) -> DataFrame:
    """Each polygon row repeated once per ``step``-degree tile (tx, ty) its bounding box covers."""
    box = bounding_box(geometry)
    staged = polygons.withColumn("_box", box)
    tx = F.explode(F.sequence(F.floor(F.col("_box.xmin") / step).cast("int"), F.floor(F.col("_box.xmax") / step).cast("int")))
    ty = F.explode(F.sequence(F.floor(F.col("_box.ymin") / step).cast("int"), F.floor(F.col("_box.ymax") / step).cast("int")))
    return staged.withColumn("tx", tx).withColumn("ty", ty)


def point_in_polygon(
    points: DataFrame,
    polygons: DataFrame,
    x: str = "longitude",
    y: str = "latitude",
    geometry: str = "geometry",
    step: float = 1.0,
) -> DataFrame:
    """All (point, polygon) pairs with the point strictly inside the polygon.

    A point on an edge or vertex is outside; holes are outside. A point inside
    nested regions matches every level. ``points`` should already be distinct.
    Every tile carries its polygon, so Spark picks the join from sizes in bytes.
    """
    tiles = tile_grid(polygons, geometry, step)
    pts = points.withColumn("tx", F.floor(F.col(x) / step).cast("int")).withColumn("ty", F.floor(F.col(y) / step).cast("int"))
    pairs = pts.join(tiles, ["tx", "ty"], "inner").filter(
        (F.col(x) > F.col("_box.xmin")) & (F.col(x) < F.col("_box.xmax"))
        & (F.col(y) > F.col("_box.ymin")) & (F.col(y) < F.col("_box.ymax"))
    )
    return pairs.filter(F.expr(strictly_within_sql(geometry, x, y))).drop("tx", "ty", "_box")


def assign_zone(
    points: DataFrame,
    polygons: DataFrame,
    keys: Sequence[str],
    zone: str,
    x: str = "longitude",
    y: str = "latitude",
    geometry: str = "geometry",
    default: str = "x",
) -> DataFrame:
    """One zone per point: the smallest ``zone`` among containing polygons, else ``default``."""
    matches = point_in_polygon(points.select(*keys, x, y), polygons.select(zone, geometry), x, y, geometry)
    best = matches.groupBy(*keys).agg(F.min(zone).alias(zone))
    return points.select(*keys).distinct().join(best, list(keys), "left").select(
        *keys, F.coalesce(F.col(zone), F.lit(default)).alias(zone)
    )


# Points that a cell may hold before its tile is cut finer, and the finest cut: 2**10 cells a side.
CELL_POINTS = 10_000
DEEPEST_CUT = 10


def locate_points(
    points: DataFrame,
    polygons: DataFrame,
    zone: str,
    x: str = "longitude",
    y: str = "latitude",
    geometry: str = "geometry",
    default: str = "x",
    step: float = 1.0,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Add to every point the smallest ``zone`` whose polygon strictly contains it, else ``default``.

    For many points that crowd together, such as buildings. Tiles of ``step`` degrees are
    cut into cells, the finer the more points they hold, so a town spreads over many tasks.
    Each occupied cell learns once which polygons reach it. Where one covers the whole cell,
    its points need no further test; only cells on a border carry the polygon itself.
    All rows and columns of ``points`` stay. Points without coordinates get ``default``.
    """
    tile = {"_tx": F.floor(F.col(x) / step), "_ty": F.floor(F.col(y) / step)}
    tiled = points.withColumns(tile)
    cuts = F.ceil(F.log2(F.greatest(F.count("*") / cell_points, F.lit(1.0))) / 2)
    # One row per tile, of which the globe has at most 360 x 180 at one degree.
    sides = F.broadcast(tiled.groupBy("_tx", "_ty").agg(F.pow(2, F.least(cuts, F.lit(DEEPEST_CUT))).cast("long").alias("_side")))
    placed = tiled.join(sides, ["_tx", "_ty"], "left")
    for c, t, v in (("_cx", "_tx", x), ("_cy", "_ty", y)):
        placed = placed.withColumn(c, F.least(F.floor((F.col(v) / step - F.col(t)) * F.col("_side")), F.col("_side") - 1))

    cell = ["_tx", "_ty", "_cx", "_cy"]
    width = F.lit(step) / F.col("_side")
    occupied = placed.select(*cell, "_side").dropna().distinct().select(
        *cell, (F.col("_tx") * step + F.col("_cx") * width).alias("_x0"), (F.col("_ty") * step + F.col("_cy") * width).alias("_y0"), width.alias("_width"))
    tiles = tile_grid(polygons.select(F.col(zone).alias("_zone"), F.col(geometry).alias("_shape")), "_shape", step).withColumnsRenamed({"tx": "_tx", "ty": "_ty"})
    x1, y1 = F.col("_x0") + F.col("_width"), F.col("_y0") + F.col("_width")
    near = occupied.join(tiles, ["_tx", "_ty"]).filter(
        (F.col("_box.xmin") <= x1) & (F.col("_box.xmax") >= F.col("_x0")) & (F.col("_box.ymin") <= y1) & (F.col("_box.ymax") >= F.col("_y0")))
    near = near.withColumns({"_mx": F.col("_x0") + F.col("_width") / 2, "_my": F.col("_y0") + F.col("_width") / 2})
    covers = ~F.expr(edge_near_box_sql("_shape", "_x0", "_y0", "_width")) & F.expr(strictly_within_sql("_shape", "_mx", "_my"))
    known = near.withColumn("_covers", covers).groupBy(*cell).agg(
        F.collect_list(F.struct("_zone", "_covers", F.when(~F.col("_covers"), F.col("_shape")).alias("_shape"))).alias("_near"))
    inside = F.expr(f"array_min(transform(filter(_near, z -> z._covers OR {strictly_within_sql('z._shape', f'`{x}`', f'`{y}`')}), z -> z._zone))")
    return placed.join(known, cell, "left").select(*points.columns, F.coalesce(inside, F.lit(default)).alias(zone))


def region_centroids(regions: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add ``longitude`` and ``latitude``: the planar area-weighted centroid in degrees."""
    c = centroid(geometry)
    return regions.withColumn("_c", c).withColumn("longitude", F.col("_c.x")).withColumn("latitude", F.col("_c.y")).drop("_c")


# ------------------------------------------------------------ simplification
def douglas_peucker(xs: np.ndarray, ys: np.ndarray, tolerance: float) -> list[int]:
    """Indices kept by Douglas–Peucker on an open line from the first to the last vertex.

    The farthest vertex from the segment (from the point when the segment has
    zero length; the first one on ties) is kept if beyond ``tolerance`` and both
    halves are processed in turn; otherwise all vertices between are dropped.
    """
    n = len(xs)
    if n <= 2:
        return list(range(n))
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        ax, ay, bx, by = xs[i], ys[i], xs[j], ys[j]
        px, py = xs[i + 1 : j], ys[i + 1 : j]
        dx, dy = bx - ax, by - ay
        length2 = dx * dx + dy * dy
        if length2 == 0:
            d = np.hypot(px - ax, py - ay)
        else:
            t = np.clip(((px - ax) * dx + (py - ay) * dy) / length2, 0.0, 1.0)
            d = np.hypot(px - (ax + t * dx), py - (ay + t * dy))
        k = int(np.argmax(d))
        if d[k] > tolerance:
            keep[i + 1 + k] = True
            stack.append((i + 1 + k, j))
            stack.append((i, i + 1 + k))
    return [int(k) for k in np.nonzero(keep)[0]]


def simplify_vertices(regions: DataFrame, key: str, tolerance: float, geometry: str = "geometry") -> DataFrame:
    """Simplify every ring on its own and list the kept vertices.

    Rings left with fewer than 4 vertices are dropped (a polygon whose outer
    ring drops is dropped with its holes); positions are renumbered from 0 in
    the simplified geometry. Only one region at a time is handled in Python.
    """

    def axis(name: str):
        return F.transform(geometry, lambda polygon: F.transform(polygon, lambda ring: F.transform(ring, lambda v: v[name])))

    def kept_rings(polygon_xs, polygon_ys):
        for number, ring in enumerate(zip(polygon_xs, polygon_ys, strict=True)):
            xs, ys = (np.asarray(values, dtype=float) for values in ring)
            kept = douglas_peucker(xs, ys, tolerance)
            if len(kept) >= 4:
                yield xs[kept], ys[kept]
            elif number == 0:
                return

    def simplify(batches):
        for pdf in batches:
            rows = []
            for region, region_xs, region_ys in pdf.itertuples(index=False, name=None):
                polygons = [[*kept_rings(*polygon)] for polygon in zip(region_xs, region_ys, strict=True)]
                for polygon_no, rings in enumerate(filter(None, polygons)):
                    for ring_no, ring in enumerate(rings):
                        rows += [(region, polygon_no, ring_no, i, x, y) for i, (x, y) in enumerate(zip(*ring, strict=True))]
            yield pd.DataFrame(rows, columns=[key, "polygon_no", "ring_no", "vertex_no", "x", "y"])

    shapes = regions.filter(F.col(geometry).isNotNull()).select(key, axis("x").alias("xs"), axis("y").alias("ys"))
    return shapes.mapInPandas(simplify, f"{key} string, polygon_no int, ring_no int, vertex_no int, x double, y double")


# ------------------------------------------------------------ hulls


def _triangulate(points: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Delaunay triangulation of distinct sorted integer points that aren't all on one line.

    Returns the third corner of the triangle to the left of each directed edge, by point
    number. Coordinates are whole numbers, so every test is exact and ties never loop.
    """

    def turn(a: int, b: int, c: int) -> int:
        (ax, ay), (bx, by), (cx, cy) = points[a], points[b], points[c]
        return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)

    def in_circle(a: int, b: int, c: int, d: int) -> bool:
        (px, py) = points[d]
        (ax, ay), (bx, by), (cx, cy) = ((points[i][0] - px, points[i][1] - py) for i in (a, b, c))
        aa, bb, cc = ax * ax + ay * ay, bx * bx + by * by, cx * cx + cy * cy
        return aa * (bx * cy - by * cx) - bb * (ax * cy - ay * cx) + cc * (ax * by - ay * bx) > 0

    corner: dict[tuple[int, int], int] = {}

    def add(a: int, b: int, c: int) -> None:
        corner[a, b], corner[b, c], corner[c, a] = c, a, b

    # The first point off the line through the ones before it makes a fan with them.
    first = next(i for i in range(2, len(points)) if turn(0, 1, i))
    line = list(range(first)) if turn(0, 1, first) > 0 else list(range(first))[::-1]
    for a, b in pairwise(line):
        add(a, b, first)
    outline = [*line, first]
    after, before = dict(zip(outline, outline[1:] + outline[:1])), dict(zip(outline[1:] + outline[:1], outline))
    last, doubtful = first, list(corner)
    for p in range(first + 1, len(points)):
        # Sorted points lie outside of all before them: they see edges on both sides of the last one.
        start = end = last
        while turn(end, after[end], p) < 0:
            add(after[end], end, p)
            doubtful.append((end, after[end]))
            end = after[end]
        while turn(before[start], start, p) < 0:
            add(start, before[start], p)
            doubtful.append((before[start], start))
            start = before[start]
        after[start], after[p], before[end], before[p] = p, end, p, start
        last = p
        # Edges whose circles hold the corner across are turned until none is left.
        while doubtful:
            a, b = doubtful.pop()
            c, d = corner.get((a, b)), corner.get((b, a))
            if c is None or d is None or not in_circle(a, b, c, d):
                continue
            del corner[a, b], corner[b, a]
            add(a, d, c)
            add(d, b, c)
            doubtful += [(a, d), (d, b), (b, c), (c, a)]
    return corner


def concave_ring(points: np.ndarray, ratio: float, resolution: float) -> np.ndarray:
    """Outline of distinct points, worn down from the triangulation's by its longest edges.

    Triangles with an outline edge longer than a threshold go, longest edge first, unless
    their third corner is on the outline already: then a point or the single outline would
    be lost. The threshold lies at ``ratio`` between the shortest and the longest edge.
    Points all on one line are returned in order. The ring is closed.
    """
    grid = np.rint(points / resolution).astype(np.int64)
    order = np.lexsort((grid[:, 1], grid[:, 0]))
    points, cells = points[order], [(int(x), int(y)) for x, y in grid[order]]
    (x0, y0), (x1, y1) = cells[0], cells[-1]
    if all((x1 - x0) * (y - y0) == (y1 - y0) * (x - x0) for x, y in cells):
        return np.vstack([points, points[:1]])

    corner = _triangulate(cells)

    def length(edge: tuple[int, int]) -> float:
        return math.dist(cells[edge[0]], cells[edge[1]])

    lengths = [length(edge) for edge in corner]
    threshold = (1 - ratio) * min(lengths) + ratio * max(lengths)
    after = {a: b for a, b in corner if (b, a) not in corner}
    longest = [(-length(edge), edge) for edge in after.items()]
    heapq.heapify(longest)
    while longest and -longest[0][0] > threshold:
        a, b = heapq.heappop(longest)[1]
        c = corner[a, b]
        if c not in after:
            after[a], after[c] = c, b
            for edge in ((a, c), (c, b)):
                heapq.heappush(longest, (-length(edge), edge))
    ring = [next(iter(after))]
    while (following := after[ring[-1]]) != ring[0]:
        ring.append(following)
    return points[[*ring, ring[0]]]


def coverage_hull(
    points: DataFrame, keys: Sequence[str], x: str = "x", y: str = "y", ratio: float = 0.5, resolution: float = 0.01
) -> DataFrame:
    """Concave hull of each key's points, as a closed ring array<struct<x, y>>.

    Its vertices are points and no point lies outside. With ``ratio`` 1 it is the convex
    hull; smaller ratios follow bays more closely. Coordinates are multiples of
    ``resolution``. Repeated points are dropped in parallel first, so the task that builds a
    key's hull holds its distinct grid cells, however many rows there are.
    """
    keys = list(keys)

    def hull(pdf: pd.DataFrame) -> pd.DataFrame:
        ring = concave_ring(pdf[[x, y]].to_numpy(dtype=float), ratio, resolution)
        row = {k: pdf[k].iloc[0] for k in keys}
        row["hull"] = [{"x": float(a), "y": float(b)} for a, b in ring]
        return pd.DataFrame([row])

    key_types = ", ".join(f"{k} {points.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_types}, hull array<struct<x:double,y:double>>"
    return points.select(*keys, x, y).dropna(subset=[x, y]).distinct().groupBy(*keys).applyInPandas(hull, schema)
