"""Near-duplicate documents by word shingles: a multi-index Hamming join on MinHash signatures.

1. Each document becomes its set of distinct word shingles, a 64-bit id of that set,
   and a signature of b-bit MinHash values. Equal sets form one class, so exact copies
   cost one row each and never meet in pairs.
2. The signature is cut into chunks. Two signatures with few differing values must, by
   the pigeonhole principle, have a chunk with at most one difference, so each chunk is
   indexed once for every value it may leave out. All pairs whose signatures differ in
   fewer than two values per chunk on average share a key; the number of chunks follows
   from the wanted similarity so that a pair right at it is missed with chance 1e-5.
3. Classes that share keys form candidate clusters. A cluster is cut into slices of
   bounded size, every pair of slices is one task, and the task compares full shingle
   sets. It returns a spanning forest of the confirmed links, never all pairs.
4. Components of the confirmed links name each document's group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.llm.shared import connected_components, documents, durable, keeps_columns
from wattframe.workers import ship_by_value

ship_by_value(__name__)

CHUNK_VALUES = 6  # MinHash values in a chunk; a key leaves one of them out
VALUE_BITS = 16
MISS_CHANCE = 1e-5
SLICE_SHINGLES = 250_000  # shingles of a cluster that one side of a comparison task holds
MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (xor-shift and multiply)."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, a blank one none."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    width = min(words, len(parts))
    out = np.full(len(parts) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out + hashed[i : len(parts) - width + 1 + i])
    return np.unique(out)


def set_id(shingles: np.ndarray) -> int:
    """Id of a shingle set, whatever order its shingles have."""
    total = mix(np.array([len(shingles)], np.uint64) + mix(shingles + MIX).sum(dtype=np.uint64))
    return int(total.astype(np.int64)[0])


def chunk_count(percent: int) -> int:
    """Chunks needed so that a pair at the wanted similarity is missed with MISS_CHANCE at most."""
    same = percent / 100
    found = same**CHUNK_VALUES + CHUNK_VALUES * (1 - same) * same ** (CHUNK_VALUES - 1)
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - found))


def index_keys(shingles: np.ndarray, chunks: int) -> np.ndarray:
    """The multi-index keys of one signature: each chunk with each one value left out."""
    n = chunks * CHUNK_VALUES
    salts = mix(np.arange(1, n + 1, dtype=np.uint64) * MIX)
    lowest = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        hashes = (shingles[None, at : at + 2048] ^ salts[:, None]) * (salts | np.uint64(1))[:, None]
        lowest = np.minimum(lowest, hashes.min(axis=1))
    values = mix(lowest) & np.uint64((1 << VALUE_BITS) - 1)
    placed = mix(values + salts).reshape(chunks, CHUNK_VALUES)
    left_out = placed.sum(axis=1, dtype=np.uint64)[:, None] - placed
    return mix(left_out.ravel() + salts).astype(np.int64)


def smallest_linked_set(percent: int) -> int:
    """Smaller sets can only be linked to equal sets, which share their class already."""
    return math.ceil(percent / (100 - percent)) if percent < 100 else 1 << 62


def sign(docs: DataFrame, words: int, percent: int) -> DataFrame:
    chunks, least = chunk_count(percent), smallest_linked_set(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = [shingle_set(text, words) for text in part.column(1).to_pylist()]
                keys = [index_keys(s, chunks) if len(s) >= least else np.empty(0, np.int64) for s in sets]
                offsets = np.cumsum([0, *map(len, keys)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(2),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys))),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "set_id", "keys"],
                )

    return docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(run, "doc_id long, text_hash long, n_shingles long, set_id long, keys array<long>")


def spanning_links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets, by exact intersection sizes.

    Sets of different ``sides`` are compared; where all sides are equal, all sets are.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, shingle, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    posting = owner[np.argsort(shingle, kind="stable")]
    starts = np.cumsum(held) - held
    ends = np.cumsum(sizes)
    root, links, across = np.arange(n), [], len(set(sides.tolist())) > 1
    for x in range(n):
        own = shingle[ends[x] - sizes[x] : ends[x]]
        own = own[held[own] > 1]
        lengths = held[own]
        total = int(lengths.sum())
        if not total:
            continue
        at = np.repeat(starts[own] - (np.cumsum(lengths) - lengths), lengths) + np.arange(total)
        common = np.bincount(posting[at], minlength=n)
        linked = 100 * common >= percent * (sizes + sizes[x] - common)
        linked &= root != root[x]
        if across:
            linked &= sides != sides[x]
        for y in np.flatnonzero(linked):
            if root[y] != root[x]:
                links.append((x, int(y)))
                root[root == root[y]] = root[x]
        if (root == root[0]).all():
            break
    return links


def confirmed_links(docs: DataFrame, classes: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between classes of one cluster whose full shingle sets are similar enough."""
    members = classes.join(clusters.toDF("set_id", "cluster"), "set_id")
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / SLICE_SHINGLES).cast("int").alias("slices"))
    members = durable(members.join(sizes, "cluster").withColumn("slice", F.pmod(F.hash("set_id"), "slices")))
    texts = docs.toDF("text_id", "text").join(members, F.col("text_id").eqNullSafe(F.col("doc_id")))
    tasks = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(
        "cluster", F.least("slice", "other").alias("one"), F.greatest("slice", "other").alias("two"), "slice", "set_id", "text"
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["set_id", "text"])
        sets = [shingle_set(text, words) for text in group["text"]]
        # A document id that stands for several texts brings them all; only the class's own counts.
        own = [i for i, (s, wanted) in enumerate(zip(sets, group["set_id"], strict=True)) if len(s) and set_id(s) == wanted]
        ids, sides = group["set_id"].to_numpy()[own], group["slice"].to_numpy()[own]
        links = spanning_links([sets[i] for i in own], sides, percent) if len(own) > 1 else []
        return pd.DataFrame({"a": [ids[x] for x, _ in links], "b": [ids[y] for _, y in links]}, dtype="int64")

    return tasks.groupBy("cluster", "one", "two").applyInPandas(compare, "a long, b long")


def with_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per document with its ``text_hash``, ``group`` and the group's smallest id; both are null without shingles."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = durable(sign(docs, words, percent))
    classes = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    classes = durable(classes)

    keyed = signed.select("set_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).where("b <> last")
    edges = keyed.join(shared.select("key", "b"), "key").select(F.col("set_id").alias("a"), "b")
    clusters = connected_components(edges)
    groups = connected_components(confirmed_links(docs, classes, clusters, words, percent))

    grouped = classes.join(groups.toDF("set_id", "group"), "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    lowest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = durable(grouped.join(lowest, "group").select("set_id", "group", "component_id"))
    return signed.drop("keys").join(named, "set_id", "left")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    can be reached over links) and ``kept`` (the row has that id).

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A
    text of fewer than ``words`` words counts as one shingle. Null and blank texts have
    no shingles and are linked with nothing. Rows that repeat an id share its group; a
    null id is never the smallest while its group has another. An empty table gives an
    empty result.
    """
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    found = with_groups(docs, words, percent).select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


@keeps_columns("doc_id", "text")
def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of near duplicates, with all its columns: the one with the smallest id.

    Rows without an id come last. Rows without any word are all kept.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    rows = with_groups(docs, words, percent).where("group is not null").groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    rows = durable(rows.withColumn("key", key))
    first = rows.groupBy("group").agg(F.min("key").alias("first"))
    # Most rows stay and stand once, so only the others are sent to the documents.
    others = rows.join(first, "group").withColumn("chosen", F.col("key").eqNullSafe(F.col("first"))).where("not chosen or copies > 1")
    others = durable(others.select(F.col("doc_id").alias("other_id"), F.col("text_hash").alias("other_hash"), "chosen"))
    own_id, own_hash = docs["doc_id"].cast("long"), F.xxhash64(docs["text"].cast("string"))
    same = own_id.eqNullSafe(F.col("other_id")) & (own_hash == F.col("other_hash"))
    repeated = docs.join(others.where("chosen"), same).withColumn("copy", F.row_number().over(Window.partitionBy("other_id", "other_hash").orderBy("other_hash")))
    return docs.join(others, same, "left_anti").unionByName(repeated.where("copy = 1").select(docs.columns))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by three-word shingles at a similarity of 0.85."""
    return near_duplicates(documents(spark, sf_dir), words=3, percent=85)
