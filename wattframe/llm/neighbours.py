"""Approximate nearest neighbours: a navigable small-world graph per shard, results merged.

Each shard holds a hierarchy of graphs over ever fewer of its vectors, stored as flat
arrays of neighbour numbers. A search walks greedily from the top graph down, keeping a
beam of the best vectors seen. Vectors are inserted and searched in batches, so that one
step of all walks is a few array operations.

Equal vectors are indexed once. A search finds distinct vectors and then lists the rows that
have them, so copies neither crowd a graph nor hide one another.

For the largest inner product instead of the smallest distance, the graph sees vectors
with one more component that gives all of them the same length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.llm.shared import durable
from wattframe.llm.vectors import best, parts_of, spread, usable_vectors
from wattframe.session import read_table
from wattframe.workers import ship_by_value

ship_by_value(__name__)

SHARD_ROWS, BLOCK_ROWS = 100_000, 20_000
LINKS = 24  # neighbours a vector keeps
THINNING = 16  # each higher graph has so many times fewer vectors
BUILD_BEAM, SEARCH_BEAM = 48, 96
BATCH, EXPAND, ENTRIES = 256, 4, 8
COPIES_A_PART = 200  # copies of a vector for which one task joins the results


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search of a batch of queries: the best numbers and scores, best first; -1 fills up."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.full((n, len(points) + 1), -1, np.int32)  # the last column stands for no neighbour
    ids, scores, done = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32), np.ones((n, beam), bool)
    new = entries
    while True:
        order = np.broadcast_to(np.arange(new.shape[1], dtype=np.int32), new.shape)
        fresh = (new >= 0) & (seen[rows, new] < 0)
        seen[rows, np.where(fresh, new, -1)] = order
        fresh &= seen[rows, new] == order  # of equal numbers in one step, the last counts
        seen[rows, np.where(fresh, new, -1)] = np.iinfo(np.int32).max
        found = np.where(fresh, np.einsum("ijk,ik->ij", points[new], queries), -np.inf).astype(np.float32)
        ids, scores, done = np.hstack([ids, new]), np.hstack([scores, found]), np.hstack([done, ~fresh])
        top = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        ids, scores, done = ids[rows, top], scores[rows, top], done[rows, top]
        if done.all():
            return np.where(np.isfinite(scores), ids, -1), scores
        nearest = np.argsort(done, axis=1, kind="stable")[:, :EXPAND]
        open_ = ~done[rows, nearest]
        done[rows, nearest] = True
        new = np.where(open_[:, :, None], links[ids[rows, nearest]], -1).reshape(n, -1)


def choose(points: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Up to LINKS of each row's candidates (best first): those nearer to the row than to any chosen one, then the best others."""
    valid = ids >= 0
    near = np.einsum("ijk,ilk->ijl", points[ids], points[ids])
    chosen = np.zeros(ids.shape, bool)
    for at in range(ids.shape[1]):
        blocked = (chosen & (near[:, at] > scores[:, at, None])).any(axis=1)
        chosen[:, at] = valid[:, at] & ~blocked & (chosen.sum(axis=1) < LINKS * 2 // 3)
    order = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :LINKS]
    out = np.take_along_axis(np.where(valid, ids, -1), order, 1)
    return np.pad(out, ((0, 0), (0, LINKS - out.shape[1])), constant_values=-1)


def link(points: np.ndarray, enter) -> np.ndarray:
    """Build one graph by inserting its vectors in batches; ``enter`` finds where a batch's searches start."""
    n = len(points)
    links = np.full((n, LINKS), -1, np.int64)
    at = 0
    while at < n:
        size = min(BATCH, max(LINKS, at), n - at)
        new = np.arange(at, at + size)
        if at == 0:
            scores = (points[new] @ points[new].T).astype(np.float32)
            np.fill_diagonal(scores, -np.inf)
            ids = np.argsort(-scores, axis=1, kind="stable")[:, : max(1, size - 1)]
            scores = np.take_along_axis(scores, ids, 1)
            ids = np.where(np.isfinite(scores), ids, -1)
        else:
            entries = enter(points[new])
            ids, scores = walk(points[:at], links[:at], points[new], np.where(entries < at, entries, entries % at), BUILD_BEAM)
        links[new] = choose(points, ids, scores)
        # Link back: every chosen neighbour weighs its new admirers against its old links.
        source, target = np.repeat(new, LINKS), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        strength = np.einsum("ij,ij->i", points[source], points[target])
        order = np.lexsort((-strength, target))
        source, target = source[order], target[order]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        offered = np.full((len(ends), LINKS), -1, np.int64)
        keep = place < LINKS
        offered[np.repeat(np.arange(len(ends)), count)[keep], place[keep]] = source[keep]
        offered = np.where((offered[:, :, None] == links[ends][:, None, :]).any(axis=2), -1, offered)
        ids = np.hstack([links[ends], offered])
        scores = np.where(ids >= 0, np.einsum("ijk,ik->ij", points[ids], points[ends]), -np.inf).astype(np.float32)
        order = np.argsort(-scores, axis=1, kind="stable")
        links[ends] = choose(points, np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1))
        at += size
    return links


def descend(points: np.ndarray, graphs: list[np.ndarray], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Search the graphs from the smallest to the largest; graph i covers the first vectors of i + 1."""
    entries = np.broadcast_to(np.arange(min(ENTRIES, len(graphs[0]))), (len(queries), min(ENTRIES, len(graphs[0]))))
    for i, links in enumerate(graphs):
        ids, scores = walk(points[: len(links)], links, queries, entries, beam if i + 1 == len(graphs) else ENTRIES * 2)
        entries = ids[:, :ENTRIES]
    return ids, scores


def build_graphs(points: np.ndarray) -> list[np.ndarray]:
    """Graphs over the first n / THINNING**i vectors, smallest first. Vectors must be in random order."""
    sizes = [len(points)]
    while sizes[0] > THINNING * LINKS:
        sizes.insert(0, sizes[0] // THINNING)
    graphs: list[np.ndarray] = []
    for size in sizes:
        above = list(graphs)
        graphs.append(link(points[:size], lambda new: descend(points, above, new, ENTRIES * 2)[0][:, :ENTRIES] if above else np.zeros((len(new), 1), np.int64)))
    return graphs


def even_lengths(vectors: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


class Index(NamedTuple):
    """``graphs``: one row per shard of distinct vectors. ``copies``: every ``vec_id`` of those that several rows have, by the smallest, ``first``."""

    graphs: DataFrame
    copies: DataFrame


def build_index(vectors: DataFrame) -> Index:
    """Index every vector: a shard holds its ids, vectors, numbers of copies and graphs as flat arrays."""
    distinct = durable(vectors.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    shards = parts_of(distinct.count(), SHARD_ROWS, least=8)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sample(frac=1, random_state=1)
        points = np.stack(group["vector"])
        graphs = build_graphs(even_lengths(points))
        flat = b"".join(g.astype("<i4").tobytes() for g in graphs)
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "length": group["length"].iloc[:1], "ids": [group["vec_id"].to_numpy().tobytes()], "copies": [group["copies"].to_numpy().tobytes()], "vectors": [points.tobytes()], "sizes": [[len(g) for g in graphs]], "links": [flat]})

    rows = spread(distinct, "shard", shards, "block", 1, "copies").drop("block").repartition(shards, "shard")
    graphs = durable(rows.groupBy("shard", "length").applyInPandas(build, "shard int, length int, ids binary, copies binary, vectors binary, sizes array<int>, links binary"))
    repeated = distinct.where("copies > 1").select("vector", F.col("vec_id").alias("first"), "copies")
    return Index(graphs, durable(vectors.join(repeated, "vector").select("first", "vec_id", "copies")))


def search_index(index: Index, queries: DataFrame, k: int) -> DataFrame:
    """About the k largest inner products for each query, without its own id; scores are exact.

    ``queries`` has ``vec_id`` and ``vector``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties to the smaller id. A query meets vectors of its own
    length only; where there are fewer than k, all are found.
    """
    blocks = parts_of(queries.count(), BLOCK_ROWS)
    shards = (index.graphs.agg(F.max("shard")).first()[0] or 0) + 1
    key = ("shard", "block", "length")

    def find(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "copies": []}).astype({"query_id": "int64", "vec_id": "int64", "copies": "int64"})]
        for shard in held.itertuples():
            ids, copies = np.frombuffer(shard.ids, np.int64), np.frombuffer(shard.copies, np.int64)
            vectors = np.frombuffer(shard.vectors).reshape(len(ids), -1)
            flat = np.frombuffer(shard.links, "<i4").astype(np.int64).reshape(-1, LINKS)
            graphs = np.split(flat, np.cumsum(shard.sizes)[:-1])
            points = even_lengths(vectors)
            for at in range(0, len(asked), BATCH):
                part = asked.iloc[at : at + BATCH]
                exact, query_ids = np.stack(part["vector"]), part["vec_id"].to_numpy()
                flat_queries = np.hstack([exact, np.zeros((len(exact), 1))]).astype(np.float32)
                near = descend(points, graphs, flat_queries, max(SEARCH_BEAM, 2 * k))[0][:, : k + 9]
                row, column = np.nonzero(near >= 0)
                hit = near[row, column]
                out.append(pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[hit], "score": np.einsum("ij,ij->i", exact[row], vectors[hit]), "copies": copies[hit]}))
        return pd.concat(out)

    asked = spread(queries, "block", blocks, "shard", shards).groupBy(*key)
    held = index.graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(*key)
    # One more than k, as a query finds itself too.
    found = best(asked.cogroup(held).applyInPandas(find, "query_id long, vec_id long, score double, copies long"), k + 1, "copies")
    return best(with_copies(found, index.copies, k + 1).where("vec_id <> query_id"), k)


def with_copies(found: DataFrame, copies: DataFrame, most: int) -> DataFrame:
    """Replace each vector found by up to ``most`` rows that have it, those with the smallest ids.

    The more copies a vector has, the more queries find it, so its ids are given to more tasks.
    """
    parts = F.ceil(F.col("copies") / COPIES_A_PART).cast("int")
    # Copies are thinned within parts of a group first, so no task sorts a whole one.
    thinned = copies.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts))
    for key in (["first", "part"], ["first"]):
        thinned = thinned.withColumn("place", F.row_number().over(Window.partitionBy(*key).orderBy("vec_id"))).where(F.col("place") <= most)
    ids = thinned.groupBy("first", "copies").agg(F.collect_list("vec_id").alias("ids"))
    ids = ids.select("first", "ids", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    asked = found.withColumn("part", F.pmod(F.xxhash64("query_id"), parts))
    joined = asked.join(ids, (asked.vec_id == ids["first"]) & (asked.part == ids.part), "left")
    return joined.select("query_id", "score", F.explode(F.coalesce("ids", F.array("vec_id"))).alias("vec_id"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the 20 nearest embeddings of every 20th one, by inner product."""
    vectors = usable_vectors(read_table(spark, sf_dir, "embeddings"), F.col("embedding").cast("array<double>"))
    vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    return search_index(build_index(vectors), vectors.where("vec_id % 20 = 0"), 20)
