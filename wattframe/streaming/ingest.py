"""Continuous loading with Structured Streaming.

New landed files are picked up by a file stream; each micro-batch is merged by
key into the target table through ``foreachBatch``. The merge keeps the winning
row per key, so replaying a micro-batch after a failure, a file landed twice or
late corrections all leave the same table: the sink is idempotent and the
checkpoint makes the source resume where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattframe.sinks.tables import TableStore


def file_stream(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``landing_dir`` as a stream (oldest files first)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def merge_stream(
    stream: DataFrame,
    store: TableStore,
    table: str,
    keys: Sequence[str],
    order: Sequence[Column],
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    after_merge: Callable[[DataFrame, int], None] | None = None,
    name: str | None = None,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
) -> StreamingQuery:
    """Merge every micro-batch into ``table`` by key; run until the available files are done.

    ``after_merge`` receives the prepared batch, e.g. to refresh aggregates of
    the time buckets the batch touched. With ``partition_by`` each micro-batch
    rewrites only the partitions it touches.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch)
        store.merge(rows, table, keys, order, partition_by=partition_by, sort_within=sort_within, n_rows=batch.count())
        if after_merge is not None:
            after_merge(rows, batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
