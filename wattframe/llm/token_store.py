"""A store of token ids with keyed access.

Documents are encoded in ascending id order and packed into shards: one row of the
Parquet files per shard, with the raw ids end to end and no per-document rows. A minimal
perfect hash maps each document id to its place. The hash keeps no keys, only a 32-bit
fingerprint per document, so reading one document costs a constant number of steps.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattframe.llm.pieces import encode_texts, text_groups
from wattframe.llm.shared import documents
from wattframe.llm.word_bpe import WordEncoder
from wattframe.session import shared_dir
from wattframe.workers import kept_in_worker, ship_by_value

ship_by_value(__name__)

SHARD_IDS = 1 << 22  # ids after which a shard is closed
GOLDEN = 0x9E3779B97F4A7C15
NO_ID = np.iinfo(np.int64).min  # stands for a null document id
SHARD_SCHEMA = (
    "part int, shard int, first_id long, last_id long, n_ids long, doc_ids array<long>, ends binary, "
    "level_sizes array<long>, level_bits binary, fingerprints binary, places binary, ids binary"
)


def hashed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * GOLDEN % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def perfect_hash(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bitmaps of the hash's levels, and the slot of each of the distinct keys.

    Keys alone in their cell of a level get its bit; the others go on to the next level.
    The rank of a key's bit over all levels is its slot, from 0 to the number of keys.
    """
    levels, slots, left, used = [], np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    while len(left):
        size = 2 * len(left) + 1
        cell = (hashed(keys[left], len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(cell, minlength=size) == 1
        settled = alone[cell]
        slots[left[settled]] = used + np.cumsum(alone)[cell[settled]] - 1
        used += int(alone.sum())
        levels.append(alone)
        left = left[~settled]
    return levels, slots


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Slot of each key; a key that was never stored gets any slot or -1."""
    slots, left, used = np.full(len(keys), -1), np.arange(len(keys)), 0
    for number, bits in enumerate(levels):
        cell = (hashed(keys[left], number) % np.uint64(len(bits))).astype(np.int64)
        hit = bits[cell]
        slots[left[hit]] = used + np.cumsum(bits)[cell[hit]] - 1
        used += int(bits.sum())
        left = left[~hit]
    return slots


def pack_shard(part: int, shard: int, doc_ids: list[int | None], texts: list[bytes], width: str) -> dict:
    """One stored row from packed 32-bit ids of documents in key order."""
    keys = np.array([NO_ID if i is None else i for i in doc_ids], np.int64)
    distinct, first = np.unique(keys, return_index=True)
    levels, slots = perfect_hash(distinct)
    fingerprints, places = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    fingerprints[slots], places[slots] = hashed(distinct, -1) >> np.uint64(32), first
    ids = np.frombuffer(b"".join(texts), "<u4").astype(width)
    return {
        "part": part, "shard": shard, "first_id": int(keys.min()), "last_id": int(keys.max()), "n_ids": len(ids), "doc_ids": doc_ids,
        "ends": np.cumsum([len(t) // 4 for t in texts]).astype("<u8").tobytes(), "level_sizes": [len(b) for b in levels],
        "level_bits": b"".join(np.packbits(b).tobytes() for b in levels), "fingerprints": fingerprints.tobytes(), "places": places.tobytes(), "ids": ids.tobytes(),
    }


class Shard:
    """Keyed reads from one stored row."""

    def __init__(self, row: dict) -> None:
        self.ends = np.frombuffer(row["ends"], "<u8").astype(np.int64)
        self.keys = np.array([NO_ID if i is None else i for i in row["doc_ids"]], np.int64)
        self.ids = np.frombuffer(row["ids"], "<u2" if len(row["ids"]) == 2 * row["n_ids"] else "<u4")
        self.fingerprints, self.places = np.frombuffer(row["fingerprints"], "<u4"), np.frombuffer(row["places"], "<u4")
        self.levels, at = [], 0
        for size in row["level_sizes"]:
            packed = np.frombuffer(row["level_bits"], np.uint8, (size + 7) // 8, at)
            self.levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        """Place of the first document with each key, -1 for keys that aren't stored."""
        slots = find_slots(self.levels, keys)
        known = (slots >= 0) & (self.fingerprints[slots] == hashed(keys, -1) >> np.uint64(32))
        return np.where(known, self.places[slots], -1)

    def read(self, place: int) -> tuple[int, np.ndarray]:
        """Offset in the shard and ids of the document at a place."""
        start = int(self.ends[place - 1]) if place else 0
        return start, self.ids[start : int(self.ends[place])]


def library_encoder(definition: str) -> WordEncoder:
    """An encoder that has the tokenizers library merge each distinct word."""
    tokenizer = Tokenizer.from_str(definition)

    def encode_words(words: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens]) for tokens in map(tokenizer.model.tokenize, words)]

    encoder = WordEncoder(json.loads(definition), encode_words)
    encoder.vocabulary = tokenizer.get_vocab_size()
    return encoder


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write the shards to the new folder ``path``.

    Documents are stored by ascending ``doc_id``, null ids first and rows with equal ids
    by text. Null and empty texts hold the end id alone. An empty table gives no shards.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.binary()), ("level_sizes", pa.list_(pa.int64())), ("level_bits", pa.binary()), ("fingerprints", pa.binary()), ("places", pa.binary()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = kept_in_worker(("store", definition.value), lambda: library_encoder(definition.value))
        width = "<u2" if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else "<u4"
        end, part, shard = end_id.to_bytes(4, "little"), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for rows, raw in text_groups(batch, "text"):
                doc_ids += rows.column(0).to_pylist()
                new = [ids + end for ids in encode_texts(raw, encoder.known_pieces, encoder.encode)]
                texts += new
                size += sum(map(len, new)) // 4
                if size >= SHARD_IDS:
                    yield pa.RecordBatch.from_pylist([pack_shard(part, shard, doc_ids, texts, width)], schema)
                    doc_ids, texts, size, shard = [], [], 0, shard + 1
        if doc_ids:
            yield pa.RecordBatch.from_pylist([pack_shard(part, shard, doc_ids, texts, width)], schema)

    ordered.mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str, keys: Sequence[int]) -> DataFrame:
    """``doc_id`` and ``token_ids`` of the given documents; ids that aren't stored give no row."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    wanted = np.array(sorted({*keys}), np.int64)
    near = shards.where((F.col("last_id") >= int(wanted[0])) & (F.col("first_id") <= int(wanted[-1]))) if len(wanted) else shards.limit(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, out = Shard(row), []
                for key, place in zip(wanted.tolist(), shard.places_of(wanted).tolist(), strict=True):
                    while 0 <= place < len(shard.keys) and shard.keys[place] == key:
                        out.append((key, shard.read(place)[1].tolist()))
                        place += 1
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in out], pa.int64()), pa.array([i for _, i in out], pa.list_(pa.int64()))], ["doc_id", "token_ids"])

    return near.mapInArrow(run, "doc_id long, token_ids array<long>")


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document, found by its key: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = F.sum("n_ids").over(Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1))
    bases = shards.select("part", "shard", F.coalesce(before, F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                places = shard.places_of(shard.keys)
                repeat = np.arange(len(places)) - np.searchsorted(shard.keys, shard.keys)
                found = [shard.read(place) for place in (places + repeat).tolist()]
                columns = [
                    pa.array([row["part"]] * len(found), pa.int32()), pa.array([row["shard"]] * len(found), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array([start for start, _ in found], pa.int64()), pa.array([len(ids) for _, ids in found], pa.int64()),
                    pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in found], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"])

    rows = shards.mapInArrow(run, "part int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return rows.join(bases, ["part", "shard"]).select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def store_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a new token store and list what it holds, read back from its files."""
    path = f"{shared_dir(spark)}/token-stores/{uuid.uuid4().hex}"
    write_token_store(documents(spark, sf_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return stored_documents(spark, path)
