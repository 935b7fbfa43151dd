"""Mixing sources to target weights, in DataFrame operations only.

Every source is cut into blocks of documents by a hash, which puts its documents in random
order. How many blocks the mix draws from each source follows from its target. A splitting
tree then divides these exact quotas among the output shards: each node hands half of its
blocks to each child, drawn from the multivariate hypergeometric distribution, so every
shard is a fair sample of the mix and no block is drawn for two shards. Last, each shard
is shuffled on its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.llm.shared import documents, durable, keeps_columns

WORD = r"[^\\x20\\x09-\\x0D]+"
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 64_000_000

# One node's blocks are dealt to its left child one by one: with r blocks left, of which the
# child still takes l, the next one is the child's with chance l / r.
LEFT_SHARE = """
aggregate(
  quotas,
  named_struct('r', total, 'l', total div 2, 'taken', cast(array() as array<bigint>)),
  (node, quota) -> if(
    quota = 0,
    named_struct('r', node.r, 'l', node.l, 'taken', concat(node.taken, array(0L))),
    aggregate(
      sequence(1L, greatest(quota, 1L)),
      named_struct('r', node.r, 'l', node.l),
      (urn, i) -> named_struct(
        'r', urn.r - 1,
        'l', urn.l - if(pmod(xxhash64({seed}, path, urn.r), 1000000007L) * urn.r < urn.l * 1000000007L, 1L, 0L)),
      urn -> named_struct('r', urn.r, 'l', urn.l, 'taken', concat(node.taken, array(node.l - urn.l))))),
  node -> node.taken)
"""


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.expr(f"'{WORD}'")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words the mix should take from each source.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, null last,
    get ``weights`` in turn and share ``share`` times all words. No target exceeds ``most``
    times its source: what is above goes to the other sources by weight. A source is full
    if its limit per weight lies below the level at which the rest fill up evenly.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limited = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))).withColumn("limit", most * F.col("source_size"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    words = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = words / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levelled = limited.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    shared_level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * shared_level)
    return levelled.select("source", "source_size", target.cast("double").alias("target"))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Divide the drawn blocks of all sources among shards: ``source, shard, first, n`` in draw order.

    ``quotas`` has ``source`` and ``quota``. The shards are the leaves of a binary tree,
    so their number is rounded up to a power of two.
    """
    listed = quotas.agg(F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", "quota"))).alias("all"))
    nodes = listed.select("all", F.lit(0).cast("long").alias("path"), F.expr("transform(all, s -> s.quota)").alias("quotas"))
    for _ in range(math.ceil(math.log2(max(1, shards)))):
        nodes = nodes.withColumn("total", F.expr("aggregate(quotas, 0L, (a, q) -> a + q)"))
        nodes = durable(nodes.withColumn("left", F.expr(LEFT_SHARE.format(seed=seed))))
        children = F.explode(F.expr("array(named_struct('path', 2 * path, 'quotas', left), named_struct('path', 2 * path + 1, 'quotas', zip_with(quotas, left, (q, l) -> q - l)))"))
        nodes = nodes.select("all", children.alias("child")).select("all", "child.path", "child.quotas")
    leaves = nodes.select("path", F.posexplode(F.arrays_zip("all", "quotas")).alias("at", "entry"))
    before = Window.partitionBy("at").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    n = F.col("entry.quotas")
    return leaves.select(F.col("entry.all.source").alias("source"), F.col("path").cast("int").alias("shard"), F.coalesce(F.sum(n).over(before), F.lit(0)).alias("first"), n.alias("n"))


def document_key(seed: int) -> Column:
    """A row's place in its source's random order; equal rows share it."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def join_source(rows: DataFrame, facts: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Add facts about sources; null is a source like any other."""
    facts = facts.withColumnsRenamed({name: f"{name}_of" for name in ("source", *keys)})
    match = F.col("source").eqNullSafe(F.col("source_of"))
    for name in keys:
        match &= F.col(name) == F.col(f"{name}_of")
    return rows.join(facts, match, how).drop("source_of", *(f"{name}_of" for name in keys))


def fill_room(candidates: DataFrame) -> DataFrame:
    """Keys of single documents that fill what whole blocks leave of a source's target.

    ``candidates`` holds the documents of one block per source. They are taken in random
    order until one doesn't fit; the one whose size is nearest to the gap then closes it.
    """
    docs = candidates.groupBy("source", "key").agg(F.sum("size").alias("size"), F.first("room").alias("room"))
    docs = docs.withColumn("filled", F.sum("size").over(Window.partitionBy("source").orderBy("key")))
    docs = docs.withColumn("taken", F.col("filled") <= F.col("room"))
    source = Window.partitionBy("source")
    gap = F.col("room") - F.coalesce(F.max(F.when(F.col("taken"), F.col("filled"))).over(source), F.lit(0))
    docs = docs.withColumn("closes", F.when(~F.col("taken") & (F.col("size") < 2 * gap), F.struct(F.abs(F.col("size") - gap), "key")))
    docs = docs.withColumn("closing", F.min("closes").over(source))
    return docs.where(F.col("taken") | (F.col("closes") == F.col("closing"))).select("key").distinct().withColumn("picked", F.lit(True))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """Decide how often the mix takes each document, and for which shards.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``size`` (words), ``source``, ``source_size``,
    ``target`` (words wanted from the source), ``shards`` (the shard of each copy taken)
    and ``key`` (which equal rows share, as they share the decision).

    A source is passed through as often as its target allows and once more in part: whole
    blocks first, then single documents of one more block. Null and blank texts have size
    0 and follow their block. The same rows give the same mix. An empty table gives an
    empty plan.
    """
    rows = durable(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_key(seed).alias("key")))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    sources = durable(sources.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / BLOCK_WORDS))))
    placed = join_source(rows, sources).withColumn("block", F.pmod("key", "blocks"))

    # The last pass takes whole blocks while they fit, and parts of the first that doesn't.
    blocks = join_source(placed.groupBy("source", "block").agg(F.sum("size").alias("words")), sources)
    filled = F.sum("words").over(Window.partitionBy("source").orderBy("block"))
    blocks = blocks.withColumn("room", F.col("rest") - filled + F.col("words"))
    blocks = durable(blocks.withColumn("use", F.when(F.col("words") <= F.col("room"), "whole").when(F.col("room") > 0, "part").otherwise("none")))

    used = F.max(F.when(F.col("use") != "none", F.col("block") + 1).otherwise(0))
    quotas = blocks.groupBy("source").agg((F.first("passes") * F.first("blocks") + used).cast("long").alias("quota"))
    words = sources.agg(F.sum("target")).first()[0] or 0
    leaves = split_quotas(quotas, math.ceil(words / SHARD_WORDS), seed).where("n > 0")
    draws = leaves.select("source", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("draw"))
    draws = join_source(draws, sources).withColumn("block", F.col("draw") % F.col("blocks"))
    last = F.floor(F.col("draw") / F.col("blocks")) == F.col("passes")
    draws = draws.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.when(~last, F.col("shard")))).alias("full"), F.max(F.when(last, F.col("shard"))).alias("last"))
    draws = durable(join_source(blocks.select("source", "block", "use"), draws, "block", how="left"))

    part = blocks.where("use = 'part'").select("source", "block", "room")
    picked = fill_room(join_source(placed.where("size > 0"), part, "block"))
    taken = join_source(placed, draws, "block").join(picked, "key", "left")
    takes_last = (F.col("use") == "whole") | ((F.col("use") == "part") & F.col("picked"))
    shards = F.concat(F.coalesce("full", F.array().cast("array<int>")), F.array(F.when(takes_last, F.col("last"))))
    return taken.select("doc_id", "size", "source", "source_size", "target", F.array_compact(shards).alias("shards"), "key")


@keeps_columns("doc_id", "text", "source")
def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per copy taken, shard by shard in random order."""
    plan = plan_mix(docs, weights, share, most, seed).where(F.size("shards") > 0).select(F.col("key").alias("mix_key"), F.col("shards").alias("mix_shards"))
    keyed = docs.withColumn("mix_place", document_key(seed))
    copies = keyed.join(plan.dropDuplicates(["mix_key"]), F.col("mix_place") == F.col("mix_key")).select(docs.columns + ["mix_place", F.posexplode("mix_shards").alias("mix_copy", "mix_shard")])
    order = F.xxhash64("mix_place", "mix_copy")
    return copies.repartition("mix_shard", F.pmod(order, F.lit(64))).sortWithinPartitions("mix_shard", order).select(docs.columns)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from each document, and where they go."""
    plan = plan_mix(documents(spark, sf_dir))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")
