"""Writing a loaded table to an external SQL database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batchsize: int = 10_000,
               partitions: int | None = None, properties: Mapping[str, str] | None = None) -> None:
    """Bulk-load ``df`` into ``table``: each task writes its rows in batches of ``batchsize``.

    ``mode`` is ``append`` or ``overwrite`` (replace the rows). ``partitions``
    caps the number of parallel connections.
    """
    staged = df.coalesce(partitions) if partitions else df
    writer = staged.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batchsize))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
