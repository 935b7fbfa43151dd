"""Helpers the corpus operators share: durable intermediate results and connected components."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.session import read_table, shared_dir


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def keeps_columns(*used: str) -> Callable:
    """Let a step over documents see only the columns it ``used``, whatever the others are called.

    The others travel in one column beside them and come back in their old places.
    """

    def wrap(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(step)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            others = [c for c in docs.columns if c not in used]
            if not others:
                return step(docs, *args, **options)
            packed = docs.select(*[c for c in docs.columns if c in used], F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns"))
            done = step(packed, *args, **options)
            return done.select(*[F.col(c) if c in used else F.col("other_columns")[c].alias(c) for c in docs.columns])

        return run

    return wrap


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's checkpoint folder.

    Executors may be lost afterwards without the plan being run again. The folder
    is the one the cluster names in ``spark.checkpoint.dir``; only where that is
    unset a folder below the warehouse is taken.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of a graph: ``edges(a, b)`` gives ``(node, component)``.

    Every round hooks each node to its smallest neighbour and contracts the graph,
    so the edges shrink until none is left. Node ids should be hashes: with ids in
    random order a chain contracts by a constant factor each round. Nodes without
    an edge do not appear; ``component`` is one of the component's nodes.
    """
    edges = durable(edges.select("a", "b").where("a <> b").distinct())
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    first = True
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = durable(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("old"), F.least("a", "b").alias("new")))
        if first:
            labels, first = hooks.toDF("node", "component"), False
        else:
            moved = labels.join(hooks, labels.component == hooks.old, "left")
            labels = durable(moved.select("node", F.coalesce("new", "component").alias("component")))
        edges = (
            edges.join(hooks.toDF("a", "new_a"), "a")
            .join(hooks.toDF("b", "new_b"), "b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .where("a <> b")
            .distinct()
        )
        edges = durable(edges)
    return labels


def ranked(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Number all rows from 0 in the given order, as column ``rank``.

    Rows are dealt to tasks by ranges of the order; rows that tie are told apart by where
    they were read, so tasks stay even however often one value comes. Each task numbers its
    own rows, and only one count per task is summed on its own.
    """
    tied = rows.withColumn("_read", F.monotonically_increasing_id())
    placed = tied.repartitionByRange(*order, "_read").sortWithinPartitions(*order, "_read")
    # The number holds the task in its upper bits and the row's place in the lower 33.
    placed = durable(placed.withColumn("_place", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_place", 33)))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_task").count().select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.col("_place").bitwiseAND(F.lit(2**33 - 1))
    return placed.join(F.broadcast(starts), "_task").withColumn("rank", F.col("_start") + within).drop("_read", "_place", "_task", "_start")
