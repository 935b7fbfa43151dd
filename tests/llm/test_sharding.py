"""Shards along a Hilbert curve: the curve itself, even cuts, and narrow ranges per shard."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wattframe.llm import sharding

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(("dims", "bits"), [(2, 2), (2, 4), (3, 3)])
def test_curve_visits_every_cell_by_single_steps(spark, dims, bits):
    side = 2**bits
    cell = F.array(*[(F.floor(F.col("id") / side**i) % side).cast("long") for i in range(dims)])
    rows = spark.range(side**dims).select(cell.alias("cell")).select("cell", sharding.hilbert_index(F.col("cell"), dims, bits).alias("place"))
    visited = sorted(rows.collect(), key=lambda row: row.place)
    assert [row.place for row in visited] == list(range(side**dims))
    assert all(sum(abs(a - b) for a, b in zip(one.cell, two.cell)) == 1 for one, two in pairwise(visited))


def test_registered_shards_of_odd_documents(spark, scratch_dir):
    texts = [None, "", "é 日本 😀", "a" * 30_000, "same", "same"]
    rows = [(i // 2 if i % 7 else None, texts[i % 6], "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0) for i in range(100)]
    spark.createDataFrame([*rows, rows[3]], DOCUMENT).write.parquet(f"{scratch_dir}/documents.parquet")
    found = sharding.document_shards(spark, scratch_dir).collect()
    stored = [*rows, rows[3]]
    expected = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, *_ in stored)
    assert Counter((row.doc_id, row["size"], row.text_crc32) for row in found) == expected
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(16))
    assert {len(s) for s in slots.values()} == {6, 7}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_value_on_most_rows_and_clashing_columns(spark):
    rows = spark.range(1000).select(F.lit("hot").alias("source"), F.col("id").alias("row"), F.lit(5).alias("rank"), F.lit("x").alias("shard"), F.lit("y").alias("place"))
    found = sharding.shard_rows(rows, ["source", "rank"], 7, ties=["row"])
    assert found.columns == ["source", "row", "rank", "place", "shard", "slot"]
    sizes = Counter(row.shard for row in found.collect())
    assert max(sizes.values()) - min(sizes.values()) == 1
    assert found.where("rank = 5 AND place = 'y'").count() == 1000


def test_empty_table_and_fewer_rows_than_shards(spark):
    empty = spark.createDataFrame([], "source string, lang string")
    assert sharding.shard_rows(empty, ["source", "lang"], 4).count() == 0
    few = spark.createDataFrame([("a", "x"), ("b", None)], "source string, lang string")
    assert len({row.shard for row in sharding.shard_rows(few, ["source", "lang"], 4).collect()}) == 2


def test_file_statistics_rule_out_most_files_in_every_column(spark, scratch_dir):
    rows = spark.range(4096).select((F.col("id") % 64).alias("a"), F.floor(F.col("id") / 64).alias("b"))
    sharding.write_clustered(rows, ["a", "b"], f"{scratch_dir}/files", 16)
    files = [pq.read_metadata(path) for path in spark.read.parquet(f"{scratch_dir}/files").select(F.input_file_name()).distinct().toPandas().iloc[:, 0].str.removeprefix("file://")]
    assert sum(meta.num_rows for meta in files) == 4096
    for column in (0, 1):
        ranges = [meta.row_group(0).column(column).statistics for meta in files]
        assert sum(s.min <= 10 <= s.max for s in ranges) <= len(files) / 2
