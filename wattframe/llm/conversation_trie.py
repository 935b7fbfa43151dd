"""Prefix trie of conversations: which openings they share, and what a cache of them saves.

Every distinct sequence of first turns is a node. Totals over the nodes below each one come
from a centroid decomposition: a tree is split where no part keeps more than half of its
turns, the total below the split is added along the path from there to the top, and the
parts are split in turn. So a conversation of a million turns takes some twenty steps, not
a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.llm.shared import durable, ranked
from wattframe.session import read_table
from wattframe.workers import ship_by_value

# Turns of a conversation that one task looks at together.
CHUNK_TURNS = 1024
# Parts of a tree with at most this many turns are summed up within one task.
PART_TURNS = 256
# Conversation ids that are joined to one string at a time.
LISTED_IDS = 10_000


def numbered_turns(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``pos`` (from 0), ``role`` and ``text`` of every turn, in the order of ``turn``.

    A null ``turn`` comes first, turns that share a number follow by role and text, and
    repeated rows stay. Null roles and texts become empty; rows without ``conv_id`` go.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    placed = ranked(rows.where("conv_id IS NOT NULL").select("conv_id", "turn", role, text), "conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    firsts = placed.groupBy("conv_id").agg(F.min("rank").alias("first"))
    return placed.join(firsts, "conv_id").select("conv_id", (F.col("rank") - F.col("first")).alias("pos"), "role", "text")


def turn_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), two hashes of the turn with its depth, and the bytes of its text."""
    return turns.select("conv_id", "depth", *[F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in ((1, "a"), (2, "b"))], F.octet_length("text").cast("long").alias("bytes"))


def prefixes(turns: DataFrame) -> DataFrame:
    """Replace the hashes of each turn by those of the whole sequence up to it.

    A sequence's hash is the exclusive or of its turns' hashes, so chunks of a long
    conversation are hashed apart and only one row per chunk is chained.
    """
    chunk = F.floor((F.col("depth") - 1) / CHUNK_TURNS)
    rows = turns.withColumn("chunk", chunk)
    totals = rows.groupBy("conv_id", "chunk").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("conv_id", "chunk", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"])
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("depth")
    rows = rows.select("conv_id", "chunk", "depth", "bytes", *[F.bit_xor(c).over(so_far).alias(c) for c in "ab"])
    return rows.join(totals, ["conv_id", "chunk"]).select("conv_id", "depth", "bytes", *[F.col(c).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in "ab"])


def ids_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ``member`` ids of every node (``conv_id``, ``depth``).

    The hash of a list is made in one go by nature, so the ids are first joined to strings
    of up to ``LISTED_IDS``, and a task holds one batch of these at a time.
    """
    ids = F.array_join(F.array_sort(F.collect_list("member")), ",").alias("ids")
    lists = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / LISTED_IDS).alias("part")).agg(ids)
    lists = lists.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *found, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if found == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = found, hashlib.sha256(ids.encode())
            yield record_batch(done, DIGEST)
        if node:
            yield record_batch([(*node, state.hexdigest())], DIGEST)

    return lists.select("conv_id", "depth", "ids").mapInArrow(digests, "conv_id long, depth long, ends_sha256 string")


DIGEST = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
TOTALS = pa.schema([(name, pa.int64()) for name in ("conv_id", "depth", "n_leaves", "saved_tokens")])


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def part_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of small parts, whose nodes come deepest first: each node's is complete when its turn comes."""
    part, open_nodes = None, {}
    for batch in batches:
        done = []
        for top, top_depth, conv, depth, parent, added_leaves, leaves, added_saved, saved in zip(*(column.to_pylist() for column in batch.columns)):
            if (top, top_depth) != part:
                part, open_nodes = (top, top_depth), {}
            below = open_nodes.pop((conv, depth), (0, 0))
            leaves, saved = leaves + below[0], saved + below[1]
            # What came from other parts was added to the nodes above as well.
            done.append((conv, depth, added_leaves + leaves, added_saved + saved))
            if depth > top_depth:
                above = open_nodes.get((parent, depth - 1), (0, 0))
                open_nodes[parent, depth - 1] = above[0] + leaves, above[1] + saved
        yield record_batch(done, TOTALS)


def subtree_totals(nodes: DataFrame, path: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Leaves and saved bytes below each node, itself included: ``n_leaves``, ``saved_tokens``.

    ``nodes`` has ``conv_id, depth, parent_conv_id, turns`` (turns at or below the node, of
    all its members), ``leaf`` and ``saved``. ``path`` gives the node (``node``) and the one
    after it (``next``) that a conversation passes at each ``depth``.

    ``turns`` weighs the parts. A part's centroid is its deepest node that holds more than
    half of its turns; it leaves the part with all below it, and each of its children starts
    a part. What was below it is added to the nodes from there up to the part's top.
    """
    part = ["top", "top_depth"]
    root = nodes.where("depth = 0").agg(F.min("conv_id")).first()[0]
    start = {"top": root, "top_depth": 0, "added_leaves": 0, "added_saved": 0}
    state = nodes.withColumns({name: F.lit(value).cast("long") for name, value in start.items()})
    finished = []
    while True:
        sizes = state.groupBy(part).agg(F.max("turns").alias("part_turns"))
        state = durable(state.join(sizes, part))
        finished.append(state.where(F.col("part_turns") <= part_turns).drop("part_turns"))
        state = state.where(F.col("part_turns") > part_turns)
        if state.isEmpty():
            break
        heavy = F.struct("conv_id", F.col("depth"), "turns")
        centroids = state.where("2 * turns > part_turns").groupBy(part).agg(F.max_by(heavy, "depth").alias("c"))
        centroids = centroids.select(*part, F.col("c.conv_id").alias("cut"), F.col("c.depth").alias("cut_depth"), F.col("c.turns").alias("cut_turns"))
        passed = path.select(F.col("conv_id"), F.col("depth").alias("cut_depth"), F.col("node"), F.col("next"))
        placed = state.drop("part_turns").join(centroids, part).join(passed, ["conv_id", "cut_depth"], "left")
        placed = durable(placed.withColumn("below", (F.col("depth") >= F.col("cut_depth")) & (F.col("node") == F.col("cut"))))

        sums = placed.where("below").groupBy(*part, "cut", "cut_depth", "cut_turns").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("all_saved"))
        upward = sums.select(F.col("cut").alias("on"), F.explode(F.sequence("top_depth", "cut_depth")).alias("depth"), "leaves", "all_saved")
        upward = upward.join(path.select(F.col("conv_id").alias("on"), "depth", F.col("node").alias("conv_id")), ["on", "depth"]).drop("on")
        is_cut = (F.col("conv_id") == F.col("cut")) & (F.col("depth") == F.col("cut_depth"))
        state = placed.join(upward, ["conv_id", "depth"], "left").select(
            "conv_id", "depth", "parent_conv_id", "leaf", "saved",
            # The centroid is a part of its own now; its own share is added at the end.
            F.when(is_cut, 0).when(F.col("leaves").isNotNull(), F.col("turns") - F.col("cut_turns")).otherwise(F.col("turns")).alias("turns"),
            (F.col("added_leaves") + F.coalesce("leaves", F.lit(0)) - F.when(is_cut, F.col("leaf")).otherwise(0)).alias("added_leaves"),
            (F.col("added_saved") + F.coalesce("all_saved", F.lit(0)) - F.when(is_cut, F.col("saved")).otherwise(0)).alias("added_saved"),
            F.when(is_cut, F.col("conv_id")).when(F.col("below"), F.col("next")).otherwise(F.col("top")).alias("top"),
            F.when(is_cut, F.col("depth")).when(F.col("below"), F.col("cut_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        )
    parts = finished[0]
    for more in finished[1:]:
        parts = parts.unionByName(more)
    parts = parts.repartition(*part).sortWithinPartitions(*part, F.col("depth").desc())
    rows = parts.select(*part, "conv_id", "depth", "parent_conv_id", "added_leaves", "leaf", "added_saved", "saved")
    return rows.mapInArrow(part_totals, "conv_id long, depth long, n_leaves long, saved_tokens long")


def build_trie(conversations: DataFrame, turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The trie of all conversations, one row per node.

    ``conversations`` lists every ``conv_id`` once, those without turns too; ``turns`` has
    ``conv_id``, ``depth`` (from 1), ``role`` and ``text``, none of them null. A node is
    named by its smallest member ``conv_id`` and its ``depth``; the root has depth 0.
    ``parent_conv_id`` names the node above (null for the root), ``n_convs`` counts the
    conversations that start with the node's turns, ``n_children`` the nodes right below and
    ``n_leaves`` the childless ones in its subtree. ``saved_tokens`` sums the text bytes
    that a cache of openings saves there: every member but one. ``ends_sha256`` is the
    SHA-256 of the ids of the conversations that end at the node. Without conversations
    there is no node.
    """
    turns = turn_hashes(turns)
    lengths = durable(conversations.select("conv_id").join(turns.groupBy("conv_id").count(), "conv_id", "left").select("conv_id", F.coalesce("count", F.lit(0)).alias("length")))
    rows = prefixes(turns).unionByName(lengths.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "bytes", "a", "b")]))
    rows = durable(rows.join(lengths, "conv_id"))
    prefix = ["depth", "a", "b"]
    members = rows.groupBy(prefix).agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"), F.sum(F.col("length") - F.col("depth") + 1).alias("turns")
    )
    passed = durable(rows.join(members.select(*prefix, "node"), prefix).select("conv_id", "depth", "length", "node"))
    step = passed.select("conv_id", (F.col("depth") - 1).alias("depth"), F.col("node").alias("next"))
    path = durable(passed.join(step, ["conv_id", "depth"], "left"))

    above = path.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    nodes = members.join(above, ["node", "depth"], "left").withColumnRenamed("node", "conv_id")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = durable(nodes.withColumns({"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("bytes")}))

    totals = subtree_totals(nodes.select("conv_id", "depth", "parent_conv_id", "turns", "leaf", "saved"), path, part_turns)
    ends = ids_digest(path.where("depth = length").select(F.col("node").alias("conv_id"), "depth", F.col("conv_id").alias("member")))
    trie = nodes.join(totals, ["conv_id", "depth"]).join(ends, ["conv_id", "depth"], "left")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest)


def share_openings(turns: DataFrame, family: int = 5, most: int = 8) -> DataFrame:
    """Let conversations of one family open alike: ``conv_id, depth, role, text``.

    The first h turns of each conversation are replaced by those of its family's first
    member, whose id is a multiple of ``family``. h is from 0 to ``most`` and follows from
    the id. A shorter first member gives all its turns, an absent one none.
    """
    turns = durable(turns)
    opening = F.crc32(F.col("conv_id").cast("string")) % (most + 1)
    first = (F.col("conv_id") - F.col("conv_id") % family).alias("first")
    members = turns.select("conv_id").distinct().select("conv_id", first, opening.alias("h"))
    openings = turns.where(F.col("pos") < most).withColumnRenamed("conv_id", "first")
    counts = openings.groupBy("first").agg(F.count("*").alias("held"))
    members = durable(members.join(counts, "first", "left").withColumn("taken", F.least("h", F.coalesce("held", F.lit(0)))))
    opened = members.join(openings, "first").where("pos < h").select("conv_id", (F.col("pos") + 1).alias("depth"), "role", "text")
    own = turns.join(members, "conv_id").where("pos >= h")
    return opened.unionByName(own.select("conv_id", (F.col("pos") - F.col("h") + F.col("taken") + 1).alias("depth"), "role", "text"))


def conversation_openings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trie of all conversations, after those of a family were given common openings."""
    turns = durable(numbered_turns(read_table(spark, sf_dir, "conversations")))
    return build_trie(turns.select("conv_id").distinct(), share_openings(turns))


ship_by_value(__name__)
