"""Exact top-k search by inner product: cover trees of queries and data, searched together.

The data are split into shards and the queries into blocks of bounded size; each pair of
them is one task. The task covers both sides with nested balls. For two balls, no inner
product can exceed that of the centres by more than the radii allow, so a pair of balls
is skipped once every query in it has k better scores.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.vectors import best, parts_of, spread, usable_vectors
from wattframe.session import read_table
from wattframe.workers import ship_by_value

ship_by_value(__name__)

SHARD_ROWS, BLOCK_ROWS = 50_000, 4_000
LEAF_ROWS, CHILDREN = 512, 8


@dataclass
class Ball:
    """Rows of a matrix within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Ball] = field(default_factory=list)


def cover(points: np.ndarray, rows: np.ndarray) -> Ball:
    """Cover tree: each next child's centre is the point farthest from those before it."""
    centre = points[rows].mean(axis=0)
    distance = np.linalg.norm(points[rows] - centre, axis=1)
    ball = Ball(rows, centre, float(distance.max()), float(np.linalg.norm(centre)))
    if len(rows) > LEAF_ROWS and ball.radius > 0:
        nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
        for child in range(CHILDREN):
            to_child = np.linalg.norm(points[rows] - points[rows[np.argmax(distance if child == 0 else nearest)]], axis=1)
            owner[to_child < nearest] = child
            nearest = np.minimum(nearest, to_child)
        ball.children = [cover(points, rows[owner == child]) for child in range(CHILDREN) if (owner == child).any()]
    return ball


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best ids and scores for each query, ties to the smaller id; -1 fills up."""
    found, scores = np.full((len(queries), k), -1, np.int64), np.full((len(queries), k), -np.inf)

    def visit(query: Ball, others: list[Ball]) -> None:
        bounds = [float(query.centre @ o.centre) + query.radius * (o.norm + o.radius) + o.radius * query.norm for o in others]
        for at in np.argsort(bounds)[::-1]:
            other = others[at]
            # The bound is rounded, hence the margin; an equal score may still win by its id.
            if bounds[at] * (1 + 1e-9 * np.sign(bounds[at])) + 1e-6 < scores[query.rows, -1].min():
                break
            if query.children:
                for child in query.children:
                    visit(child, [other])
            elif other.children:
                visit(query, other.children)
            else:
                products = queries[query.rows] @ points[other.rows].T
                products[query_ids[query.rows][:, None] == ids[other.rows][None, :]] = -np.inf
                merged = np.hstack([scores[query.rows], products])
                named = np.hstack([found[query.rows], np.broadcast_to(ids[other.rows], products.shape)])
                order = np.lexsort((named, -merged), axis=1)[:, :k]
                scores[query.rows], found[query.rows] = np.take_along_axis(merged, order, 1), np.take_along_axis(named, order, 1)

    visit(cover(queries, np.arange(len(queries))), [cover(points, np.arange(len(points)))])
    return found, scores


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the largest inner product for each query, without the query's own id.

    Both tables have ``vec_id`` and ``vector`` (whole numbers as doubles), each id once.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller
    id. Vectors are compared with those of the same length. Fewer candidates than k are
    all returned; without any, or with an empty table, a query has no row.
    """
    shards, blocks = parts_of(vectors.count(), SHARD_ROWS, least=8), parts_of(queries.count(), BLOCK_ROWS)
    key = ("shard", "block", "length")

    def find(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        query_ids = asked["vec_id"].to_numpy()
        ids, scores = search(np.stack(asked["vector"]), query_ids, np.stack(held["vector"]), held["vec_id"].to_numpy(), k)
        real = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(query_ids, k)[real.ravel()], "vec_id": ids[real], "score": scores[real]})

    asked = spread(queries, "block", blocks, "shard", shards).groupBy(*key)
    held = spread(vectors, "shard", shards, "block", blocks).groupBy(*key)
    return best(asked.cogroup(held).applyInPandas(find, "query_id long, vec_id long, score double"), k)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others, on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = usable_vectors(read_table(spark, sf_dir, "embeddings"), steps)
    found = exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
    return found.withColumn("score", F.col("score").cast("long"))
