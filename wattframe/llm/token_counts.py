"""Documents in flat token files that have no index.

A file is a sequence of blocks of ids; documents follow each other, each closed by an
end-of-document id, and run across block borders. Every block is searched for that id on
its own. A prefix scan over the blocks then carries the last end seen, the ids and the
documents before each block, which is all it takes to stitch documents together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattframe.workers import ship_by_value

ship_by_value(__name__)


def document_lengths(blocks: DataFrame, end_id: int, id_type: str = "<u2") -> DataFrame:
    """List the documents of token files.

    ``blocks`` has ``file``, ``block`` (its order in the file) and ``ids``, packed as the
    numpy type ``id_type``. Returns ``file``, ``document`` (from 0), ``start`` (ids before
    it), ``n_tokens`` (with the end id) and ``ended``: ids after a file's last end form a
    document that isn't ended. Null and empty blocks hold no ids; a document may span any
    number of blocks. Other columns are ignored. Blocks must not be repeated.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b or b"", id_type) for b in batch.column(2).to_pylist()]
            ends = [np.flatnonzero(i == end_id) + 1 for i in ids]
            columns = [batch.column(0), batch.column(1), pa.array([len(i) for i in ids], pa.int64()), pa.array(ends, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["file", "block", "n_ids", "ends"])

    found = blocks.select(F.col("file").cast("string"), F.col("block").cast("long"), "ids").mapInArrow(scan, "file string, block long, n_ids long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    placed = placed.withColumn("last_end", F.expr("base + try_element_at(ends, -1)"))
    carried = placed.select(
        "file",
        "base",
        "n_ids",
        "ends",
        F.coalesce(F.max("last_end").over(before), F.lit(0)).alias("open"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull().alias("is_last"),
    )
    closed = carried.select("file", "base", "ends", "open", "documents", F.posexplode("ends").alias("at", "end")).select(
        "file",
        (F.col("documents") + F.col("at")).alias("document"),
        F.expr("if(at = 0, open, base + ends[at - 1])").alias("start"),
        F.expr("base + end - if(at = 0, open, base + ends[at - 1])").alias("n_tokens"),
        F.lit(True).alias("ended"),
    )
    tail = carried.where("is_last").select(
        "file",
        (F.col("documents") + F.size("ends")).alias("document"),
        F.expr("coalesce(base + try_element_at(ends, -1), open)").alias("start"),
        F.expr("base + n_ids - coalesce(base + try_element_at(ends, -1), open)").alias("n_tokens"),
        F.lit(False).alias("ended"),
    )
    return closed.union(tail.where("n_tokens > 0"))
