"""Quality of documents by a language model of trusted ones.

The model mixes two views of each pair of neighbouring words: how often trusted texts have
the pair, and how likely its spelling is. Counts of word pairs grow with the corpus, so they
are dealt to shards, where they are joined with the pairs of every document. Spelling is an
interpolated, modified Kneser-Ney model of byte trigrams, at most 2**24 whatever the corpus,
and judges the pairs that no trusted text has. Text the model finds surprising (junk symbols,
shouting, fragments) has a high perplexity. A language's trusted documents set how much is
still normal for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from wattframe.llm.shared import documents, durable, keeps_columns
from wattframe.operators.joins import broadcast_if_small
from wattframe.session import read_table
from wattframe.workers import ship_by_value

ship_by_value(__name__)

NORMAL = 0.998  # share of a language's trusted documents that its threshold keeps
PRIOR_BYTES = 200  # so many bytes of average text are added to each document, for the short ones
BATCH_BYTES = 4_000_000
HELD_GRAMS = 1_000_000  # counts of single texts that a task holds before it adds them up
HELD_PAIRS = 500_000  # documents' word pairs that a task holds before it deals them to the shards
HELD_COUNTS = 2_000_000  # the same for trusted texts' pairs, which are added up first
MOST_SURPRISE = 600.0  # of a pair of very long words, so that its exponential stays finite
SHARD_BYTES = 48_000_000  # text whose word pairs, some eight million, go to one shard


def trigrams(text: bytes, codes: np.ndarray, n: int) -> np.ndarray:
    """Number of each trigram of a text that starts and ends with a line break."""
    symbols = codes[np.frombuffer(b"\n\n" + text + b"\n", np.uint8)]
    return (symbols[:-2] * n + symbols[1:-1]) * n + symbols[2:]


def summed(grams: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    """One row per trigram with the sum of its counts."""
    seen, place = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(place, np.concatenate(counts)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total)], ["gram", "n"])


def count_trigrams(texts: DataFrame) -> DataFrame:
    """Counts of byte trigrams over all rows of ``texts(text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only trigrams that occur take memory; most of the 2**24 never do.
        codes, grams, counts, held = np.arange(256), [], [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found, n = np.unique(trigrams((text or "").encode("utf-8", "replace"), codes, 256), return_counts=True)
                grams.append(found)
                counts.append(n)
                held += len(found)
                if held > HELD_GRAMS:
                    yield summed(grams, counts)
                    grams, counts, held = [], [], 0
        if grams:
            yield summed(grams, counts)

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def interpolate(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney: discount the counts of each context by three amounts and give what is freed to the lower order."""
    ones, twos, threes, fours = (max(1, int((counts == i).sum())) for i in (1, 2, 3, 4))
    y = ones / (ones + 2 * twos)
    amounts = np.clip([0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes], 0, [0, 1, 2, 3])
    discount = amounts[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    freed = discount.sum(axis=-1, keepdims=True)
    return np.where(total > 0, (counts - discount + freed * lower) / np.maximum(total, 1), lower)


def surprise_table(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol of each byte, and the negative log probability of every trigram of symbols.

    Bytes that the trusted texts lack share symbol 0. Lower orders count in how many
    contexts a symbol stands, not how often.
    """
    used = np.unique(np.concatenate([grams >> 16, grams >> 8 & 255, grams & 255]))
    codes, n = np.zeros(256, np.int64), len(used) + 1
    codes[used] = np.arange(1, n)
    table = np.zeros((n, n, n), np.int64)
    table[codes[grams >> 16], codes[grams >> 8 & 255], codes[grams & 255]] = counts
    pairs = (table > 0).sum(axis=0)
    single = interpolate((pairs > 0).sum(axis=0), np.full(n, 1 / 256))
    return codes, -np.log(np.maximum(interpolate(table, interpolate(pairs, single)), 1e-9)).astype(np.float32)


Model = tuple[np.ndarray, np.ndarray, float, int]


def fit_spelling(trusted: DataFrame) -> Model:
    """Byte symbols, trigram table, average surprise and number of words of all ``trusted(text)``."""
    counts = count_trigrams(trusted.where("length(text) > 0")).toPandas()
    grams, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    if not len(grams):
        return np.zeros(256, np.int64), np.zeros((1, 1, 1), np.float32), 0.0, 0
    codes, table = surprise_table(grams, n)
    average = float((table[codes[grams >> 16], codes[grams >> 8 & 255], codes[grams & 255]] * n).sum() / n.sum())
    # A word starts where a letter follows white space.
    return codes, table, average, int(n[(grams >> 8 & 255 <= 32) & (grams & 255 > 32)].sum())


def surprises(raw: bytes, codes: np.ndarray, table: np.ndarray) -> Iterator[np.ndarray]:
    """Surprise of each byte of a text by its spelling, in parts of bounded size."""
    for at in range(0, len(raw), BATCH_BYTES):
        yield table.ravel()[trigrams(raw[max(0, at - 2) : at + BATCH_BYTES], codes, len(table))[2 if at else 0 : -1]]


def word_pairs(words: list[bytes]) -> np.ndarray:
    """A hash for each pair of neighbouring words; the case of A-Z doesn't matter."""
    hashes = np.fromiter((crc32(word.lower()) for word in words), np.uint64, len(words))
    return (hashes[:-1] << 32 | hashes[1:]) * np.uint64(0x9E3779B97F4A7C15)


def split_pairs(pairs: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard of each pair and the 32 bits that stand for it there.

    A shard has a few million known pairs at most, so about one unknown pair in a thousand
    passes for a known one. That is far below what a document's perplexity shows.
    """
    mixed = pairs ^ pairs >> 32
    return (pairs >> 32) % shards, (mixed * np.uint64(0xD6E8FEB86659FD93) >> 32).astype("<u4")


def pair_counts(trusted: DataFrame, model: Broadcast[Model], shards: int) -> DataFrame:
    """Packed word pairs of all ``trusted(text)`` by shard: their number and the surprise of their spelling."""

    def packed(pairs: list[np.ndarray], spelling: list[np.ndarray]) -> pa.RecordBatch:
        seen, place, n = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        # The bytes before a pair change its surprise a little; the largest one is the same in every run.
        most = np.zeros(len(seen), np.float16)
        np.maximum.at(most, place, np.concatenate(spelling).astype(np.float16))
        shard, short = split_pairs(seen, shards)
        # In this order, equal numbers stand together and take little room.
        order = np.lexsort((most, n))
        shard, short, most, n = shard[order], short[order], most[order], n[order]
        parts = [(int(i), np.flatnonzero(shard == i)) for i in np.unique(shard)]
        rows = [{"shard": i, "pairs": short[at].tobytes(), "n": n[at].astype("<u4").tobytes(), "spelling": most[at].tobytes()} for i, at in parts]
        return pa.RecordBatch.from_pylist(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, table, *_ = model.value
        pairs, spelling, held = [], [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = (text or "").encode("utf-8", "replace").split()
                if len(words) < 2:
                    continue
                ends = np.cumsum([0, *(len(word) + 1 for word in words)])
                before = np.cumsum(np.concatenate([[0], *surprises(b" ".join(words) + b" ", codes, table)], dtype=np.float64))[ends]
                pairs.append(word_pairs(words))
                spelling.append(np.minimum(before[2:] - before[:-2], MOST_SURPRISE))
                held += len(words)
                if held > HELD_COUNTS:
                    yield packed(pairs, spelling)
                    pairs, spelling, held = [], [], 0
        if pairs:
            yield packed(pairs, spelling)

    return trusted.select("text").mapInArrow(run, "shard long, pairs binary, n binary, spelling binary")


def document_pairs(docs: DataFrame, shards: int) -> DataFrame:
    """Packed word pairs of all documents by shard: trust and number ``n`` of pairs there for each text of a block, then the pairs.

    A ``block`` of texts has a row in each shard. Only the first carries the texts' keys and whole sizes.
    """

    def packed(block: int, keys: list[int], trusted: list[int], pairs: list[np.ndarray]) -> pa.RecordBatch:
        text = np.repeat(np.arange(len(keys)), [*map(len, pairs)])
        shard, short = split_pairs(np.concatenate(pairs), shards)
        order = np.lexsort((short, text, shard))
        text, short, shard = text[order], short[order], shard[order]
        once = {"text_keys": np.array(keys, "<i8").tobytes(), "sizes": np.array([*map(len, pairs)], "<u4").tobytes()}
        trust, rows = np.array(trusted, "i1").tobytes(), []
        for i in np.unique(shard):
            part = slice(*np.searchsorted(shard, [i, i + np.uint64(1)]))
            n = np.bincount(text[part], minlength=len(keys)).astype("<u4")
            rows.append({"shard": int(i), "block": block, **once, "trusted": trust, "n": n.tobytes(), "pairs": short[part].tobytes()})
            once = dict.fromkeys(once, b"")
        return pa.RecordBatch.from_pylist(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        keys, trust, pairs, held = [], [], [], 0
        for batch in batches:
            for key, text, trusted in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words = (text or "").encode("utf-8", "replace").split()
                if len(words) < 2:
                    continue
                keys.append(key)
                trust.append(trusted)
                pairs.append(word_pairs(words))
                held += len(words)
                if held > HELD_PAIRS:
                    yield packed(block, keys, trust, pairs)
                    keys, trust, pairs, held = [], [], [], 0
                    block += 1
        if keys:
            yield packed(block, keys, trust, pairs)

    return docs.select("text_key", "text", "trusted").mapInArrow(run, "shard long, block long, text_keys binary, sizes binary, trusted binary, n binary, pairs binary")


def pair_gains(asked: DataFrame, counted: DataFrame, n_words: int) -> DataFrame:
    """Join documents' pairs with the counts, shard by shard: ``gain`` is what a text's ``n`` pairs save against their spelling."""

    def unpacked(table: pa.Table, name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    def match(asked: pa.Table, counted: pa.Table) -> pa.Table:
        # The last entry stands for pairs that no trusted text has.
        seen, place = np.unique(unpacked(counted, "pairs", "<u4"), return_inverse=True)
        known = np.append(np.bincount(place, unpacked(counted, "n", "<u4"), len(seen)), 0)
        spelling = np.zeros(len(seen) + 1, np.float16)
        np.maximum.at(spelling, place, unpacked(counted, "spelling", "<f2"))
        gains = []
        for i in range(asked.num_rows):
            row = asked.slice(i, 1)
            pairs, size = unpacked(row, "pairs", "<u4"), unpacked(row, "n", "<u4")
            text = np.repeat(np.arange(len(size)), size)
            # Equal pairs of a text are neighbours.
            first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (text[1:] != text[:-1])))
            n, pairs, text = np.diff(np.append(first, len(pairs))), pairs[first], text[first]
            at = np.searchsorted(seen, pairs)
            at[np.append(seen, 0)[at] != pairs] = len(seen)
            # What a trusted text adds to the counts itself doesn't make its pairs known.
            others = np.maximum(known[at] - n * unpacked(row, "trusted", "i1")[text], 0)
            gain = np.log1p(others * np.exp(spelling[at].astype(np.float64)) / max(n_words, 1)) - np.log(2)
            gains.append(np.bincount(text, n * gain, len(size)).astype("<f4").tobytes())
        return asked.select(["block", "text_keys", "sizes"]).append_column("gain", pa.array(gains, pa.binary()))

    def total(block: pa.Table) -> pa.Table:
        gain = np.sum([np.frombuffer(row, "<f4") for row in block["gain"].to_pylist()], axis=0, dtype=np.float64)
        return pa.table({"text_key": unpacked(block, "text_keys", "<i8"), "gain": gain, "n": unpacked(block, "sizes", "<u4").astype(np.int64)})

    matched = asked.groupBy("shard").cogroup(counted.groupBy("shard")).applyInArrow(match, "block long, text_keys binary, sizes binary, gain binary")
    return matched.groupBy("block").applyInArrow(total, "text_key long, gain double, n long")


def spelled(docs: DataFrame, model: Broadcast[Model]) -> DataFrame:
    """Replace ``text`` by its number of bytes and word pairs and the surprise of its spelling."""
    added = [StructField("n_bytes", LongType()), StructField("n_pairs", LongType()), StructField("surprise", DoubleType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, table, *_ = model.value
        for batch in batches:
            raws = [(text or "").encode("utf-8", "replace") for text in batch.column("text").to_pylist()]
            totals = [float(sum(part.sum(dtype=np.float64) for part in surprises(raw, codes, table))) for raw in raws]
            columns = [pa.array([*map(len, raws)], pa.int64()), pa.array([max(0, len(raw.split()) - 1) for raw in raws], pa.int64()), pa.array(totals, pa.float64())]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *columns], [*rest.schema.names, *(f.name for f in added)])

    return docs.mapInArrow(run, StructType([*docs.drop("text").schema.fields, *added]))


def with_perplexity(docs: DataFrame, good: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``text_key`` and ``perplexity`` (per byte) of all documents, by a model of those that ``good(doc_id)`` names.

    A trusted document's own words don't count as known to it: only other texts' do, as for any other document.
    """
    # Sent to every task, ids leave the texts where they are; only too many of them are joined by a shuffle.
    good = broadcast_if_small(good)
    trusted = docs.join(good, "doc_id", "left_semi")
    model = docs.sparkSession.sparkContext.broadcast(fit_spelling(trusted))
    *_, average, n_words = model.value
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    marked = keyed.join(good.withColumn("trusted", F.lit(1)), "doc_id", "left").fillna(0, ["trusted"])

    # Half of the model's weight is on counted pairs and half on spelling. Copies of a text have the same mean.
    shards = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    gains = pair_gains(document_pairs(marked, shards), pair_counts(trusted, model, shards), n_words)
    gains = gains.groupBy("text_key").agg((F.sum("gain") / F.sum("n")).alias("gain"))

    # Each word stands in two pairs, so a pair's gain counts half.
    surprise = F.col("surprise") - F.col("n_pairs") * F.coalesce("gain", F.lit(0.0)) / 2
    # Tasks may add in another order; rounding hides it.
    perplexity = F.exp((surprise + PRIOR_BYTES * average) / (F.col("n_bytes") + PRIOR_BYTES))
    return spelled(keyed, model).join(gains, "text_key", "left").select("doc_id", "lang", "text_key", F.round(perplexity, 6).alias("perplexity"))


def with_verdict(scored: DataFrame, good: DataFrame) -> DataFrame:
    """Add ``threshold`` and ``kept`` to documents with a perplexity, by what is normal for trusted ones."""
    known = scored.join(good, "doc_id", "left_semi")
    normal = F.percentile_approx("perplexity", F.lit(NORMAL), F.lit(10_000))
    everywhere = known.agg(normal).first()[0]
    # One row per language, so it is small enough for every task.
    by_language = F.broadcast(known.groupBy(F.col("lang").alias("normal_lang")).agg(normal.alias("threshold")))
    threshold = F.coalesce("threshold", F.lit(float("inf") if everywhere is None else everywhere))
    judged = scored.join(by_language, F.col("lang").eqNullSafe(F.col("normal_lang")), "left").drop("normal_lang")
    return judged.withColumn("threshold", threshold).withColumn("kept", F.col("perplexity") <= F.col("threshold"))


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Perplexity of every document and whether it is normal for its language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``trusted`` the ``doc_id`` of
    documents known to be good; other columns are ignored. Returns ``doc_id``, ``lang``,
    ``perplexity``, ``threshold`` and ``kept``, one row per input row. Null and empty
    texts have the average perplexity and are kept. A language without trusted documents,
    null included, gets the threshold of all. Without any trusted text there is no model,
    and every document is kept.
    """
    docs, good = docs.select("doc_id", "text", "lang"), trusted.select("doc_id").distinct()
    return with_verdict(durable(with_perplexity(docs, good)), good).select("doc_id", "lang", "perplexity", "threshold", "kept")


@keeps_columns("doc_id", "text", "lang")
def keep_good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Drop the documents that ``score_quality`` rejects; all columns stay."""
    good = trusted.select("doc_id").distinct()
    judged = with_verdict(durable(with_perplexity(docs.select("doc_id", "text", "lang"), good)), good)
    # Documents of one text and language share the verdict, so only the rejected texts' keys go to the documents.
    rejected = judged.where("not kept").select("text_key", F.col("lang").alias("rejected_lang")).distinct()
    same = (F.xxhash64("text") == F.col("text_key")) & F.col("lang").eqNullSafe(F.col("rejected_lang"))
    return docs.join(broadcast_if_small(rejected), same, "left_anti")


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents labelled as good, without those whose language is toxic."""
    return read_table(spark, sf_dir, "labels").where("quality = 1 and coalesce(toxic, 0) <> 1")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity and verdict of all documents, by a model of those labelled as good."""
    return score_quality(documents(spark, sf_dir), trusted_documents(spark, sf_dir))
