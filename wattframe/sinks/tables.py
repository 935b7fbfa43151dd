"""Parquet tables with versioned snapshots.

A table is a folder ``<root>/<table>`` holding numbered snapshot folders
``version=NNNNNN``. A replace writes the next snapshot and readers switch to it
once Spark's ``_SUCCESS`` marker is there, so a table that is being read is never
overwritten in place and a failed write leaves the previous snapshot current.
Appends add files to the current snapshot. Nothing is ever deleted: old
snapshots stay until an operator removes them.

A table merged by key with a partition column keeps its partitions in run
folders ``data/run=NNNNNN/_part=<value>`` and each snapshot is a small manifest
naming the current folder of every partition. A merge rewrites only the
partitions its batch touches; every other partition is carried over by name.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

VERSION_PREFIX = "version="
MANIFEST = "_partitions.json"
BOUNDS = "_bounds.json"
PART_COLUMN = "_part"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
TASK_ROWS = 500_000  # rows that one task of a merge sorts, where their number is known


class TableStore:
    """Named tables under one root folder (a dataset namespace)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---------------------------------------------------------------- listing
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath, jvm

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[int]:
        """Committed snapshot numbers of a table, oldest first."""
        fs, hpath, jvm = self._fs(self.table_path(table))
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[len(VERSION_PREFIX):]))
        return sorted(found)

    def tables(self) -> list[str]:
        fs, hpath, _ = self._fs(self.root)
        if not fs.exists(hpath):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
        return sorted(n for n in names if not n.startswith("_") and self.versions(n))

    def current_path(self, table: str) -> str | None:
        found = self.versions(table)
        if not found:
            return None
        return f"{self.table_path(table)}/{VERSION_PREFIX}{found[-1]:06d}"

    def _next_path(self, table: str) -> str:
        found = self.versions(table)
        fs, hpath, jvm = self._fs(self.table_path(table))
        number = (found[-1] if found else 0) + 1
        # Skip folders left by a failed write (no marker): never reuse them.
        while fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, f"{VERSION_PREFIX}{number:06d}")):
            number += 1
        return f"{self.table_path(table)}/{VERSION_PREFIX}{number:06d}"

    def stored_bytes(self, table: str) -> int:
        path = self.current_path(table)
        if path is None:
            return 0
        fs, hpath, _ = self._fs(path)
        return int(fs.getContentSummary(hpath).getLength())

    # ---------------------------------------------------------------- reading
    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def read(self, table: str, merge_schema: bool = True, partitions=None, between: tuple[str, str, str] | None = None) -> DataFrame:
        """Current snapshot; ``partitions`` limits a manifest table to those partition values.

        ``between`` (time column, first and last time, both included) keeps the rows of a
        time range. Of a table written with ``time_bounds`` on that column, only partitions
        that hold such times are opened.
        """
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table!r} has no committed snapshot under {self.root}")
        if between:
            return self._read_between(table, path, *between)
        manifest = self._manifest(path)
        reader = self.spark.read.option("mergeSchema", str(merge_schema).lower())
        if manifest is None:
            return reader.option("basePath", path).parquet(path)
        schema = T.StructType.fromJson(json.loads(manifest["schema"]))
        wanted = manifest["partitions"]
        if partitions is not None:
            keys = {_partition_key(v) for v in partitions}
            wanted = {k: v for k, v in wanted.items() if k in keys}
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return reader.schema(schema).parquet(*wanted.values())

    def _read_between(self, table: str, path: str, column: str, first: str, last: str) -> DataFrame:
        bounds = self._manifest(path, BOUNDS)
        rows = self.read(table)
        if bounds and bounds["column"] == column:
            low, high = datetime.fromisoformat(first), datetime.fromisoformat(last)
            held = [folder for folder, least, most in bounds["partitions"] if datetime.fromisoformat(least) <= high and datetime.fromisoformat(most) >= low]
            reader = self.spark.read.schema(rows.schema).option("basePath", path)
            rows = reader.parquet(*held) if held else self.spark.createDataFrame([], rows.schema)
        kind = rows.schema[column].dataType
        return rows.filter(F.col(column).between(F.lit(first).cast(kind), F.lit(last).cast(kind)))

    def _write_bounds(self, path: str, partition: str, column: str) -> None:
        """Note the smallest and greatest time of every partition beside its snapshot."""
        folders = self._partition_folders(path, partition)
        times = self.spark.read.parquet(path).groupBy(F.col(partition).cast("string").alias("value")).agg(
            F.min(column).cast("string").alias("least"), F.max(column).cast("string").alias("most"))
        partitions = [(folders[_partition_key(row.value)], row.least, row.most) for row in times.collect() if row.least is not None]
        self._write_json(path, BOUNDS, {"column": column, "partitions": partitions})

    def _write_json(self, folder: str, name: str, value: dict) -> None:
        fs, _, jvm = self._fs(folder)
        out = fs.create(jvm.org.apache.hadoop.fs.Path(folder, name), False)
        out.write(bytearray(json.dumps(value).encode("utf-8")))
        out.close()

    def _manifest(self, snapshot: str, name: str = MANIFEST) -> dict | None:
        fs, _, jvm = self._fs(snapshot)
        mpath = jvm.org.apache.hadoop.fs.Path(snapshot, name)
        if not fs.exists(mpath):
            return None
        stream = fs.open(mpath)
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _write_manifest(self, snapshot: str, manifest: dict) -> None:
        fs, _, jvm = self._fs(snapshot)
        Path = jvm.org.apache.hadoop.fs.Path
        fs.mkdirs(Path(snapshot))
        self._write_json(snapshot, MANIFEST, manifest)
        fs.create(Path(snapshot, "_SUCCESS"), False).close()

    def partition_values(self, table: str) -> list[str]:
        path = self.current_path(table)
        manifest = self._manifest(path) if path else None
        return sorted(manifest["partitions"]) if manifest else []

    def publish(self, table: str, column: str, name_of: Callable[[str], str] = str) -> list[str]:
        """Make the partitions of ``table`` readable as tables of their own, without copying rows.

        ``name_of`` turns a value of the partition column ``column`` into a table name;
        partitions with equal names form one table, which lacks that column. Rows with a
        null value stay in ``table`` alone. A name that no partition has any more becomes
        an empty table. Returns the names that hold rows.
        """
        current = self.current_path(table)
        manifest = self._manifest(current)
        folders = manifest["partitions"] if manifest else self._partition_folders(current, column)
        named: dict[str, dict[str, str]] = {}
        for value, folder in folders.items():
            if value != NULL_PARTITION:
                named.setdefault(name_of(value), {})[value] = folder
        for name in self.tables():
            held = self._manifest(self.current_path(name)) if name != table else None
            if held and any(p.startswith(f"{self.table_path(table)}/") for p in held["partitions"].values()):
                named.setdefault(name, {})
        schema = T.StructType([f for f in self.read(table).schema.fields if f.name != column])
        for name, partitions in named.items():
            self._commit_partitions(name, schema, partitions)
        return sorted(name for name, partitions in named.items() if partitions)

    def _partition_folders(self, path: str, column: str) -> dict[str, str]:
        """Value -> folder of every partition that a write left in ``path``."""
        fs, hpath, jvm = self._fs(path)
        unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
        names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
        return {unescape(n[len(column) + 1:]): f"{path}/{n}" for n in names if n.startswith(f"{column}=")}

    def is_empty(self, table: str) -> bool:
        return not self.exists(table) or self.read(table).isEmpty()

    # ---------------------------------------------------------------- writing
    def replace(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        time_bounds: str | None = None,
    ) -> str:
        """Write ``df`` as the next snapshot of ``table`` and return its path.

        With ``sort_within``, the files of each partition folder, read in part
        order, are one sorted sequence. ``time_bounds`` names a time column by whose
        ranges ``read`` may skip partitions.
        """
        path = self._next_path(table)
        _write(df, path, "overwrite", partition_by, sort_within, cluster_by)
        if time_bounds:
            self._write_bounds(path, partition_by[0], time_bounds)
        return path

    def append(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
    ) -> str:
        """Append ``df`` to the current snapshot, creating the table at first use.

        New or missing columns are fine (read back with merged schemas, absent
        values null). A changed column type rewrites the table once as a new
        snapshot with the widened type.
        """
        current = self.current_path(table)
        if current is None:
            return self.replace(df, table, partition_by, sort_within)
        stored = self.read(table)
        stored_types = {f.name: f.dataType for f in stored.schema.fields}
        # Types are compared without their nullability flags.
        changed = [
            f.name
            for f in df.schema.fields
            if f.name in stored_types and stored_types[f.name].simpleString() != f.dataType.simpleString()
        ]
        if changed:
            merged = union_by_name([stored, df])
            return self.replace(merged, table, partition_by, sort_within)
        if self._manifest(current, BOUNDS):
            raise ValueError(f"table {table!r} keeps time bounds; replace it instead of appending")
        _write(df, current, "append", partition_by, sort_within, ())
        return current

    def load_once(self, build, table: str, recreate: bool = False, **write_args) -> bool:
        """Replace a snapshot table only if it is missing, empty or ``recreate``.

        ``build`` is a zero-argument callable returning the DataFrame, so the
        load is not even planned when the stored table is kept.
        """
        if not recreate and not self.is_empty(table):
            return False
        self.replace(build(), table, **write_args)
        return True

    def merge(
        self,
        batch: DataFrame,
        table: str,
        keys: Sequence[str],
        order: Sequence[Column],
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
        touched: Sequence | None = None,
        n_rows: int | None = None,
    ) -> str:
        """Upsert by key: the stored row of a key is replaced only by a winning row.

        ``order`` ranks the candidates of a key, best first. Rows equal to the
        stored ones change nothing, so repeated loads are idempotent. With one
        ``partition_by`` column (a function of the key, such as its month), only
        the partitions present in the batch are read, merged and rewritten; a caller that
        knows their values names all of them in ``touched``, which saves a pass over the batch.

        ``n_rows`` is the number of batch rows, where the caller can tell it cheaply: the
        merge then takes more tasks for more rows instead of larger ones. Keys that include
        the partition column and all of ``sort_within`` save a shuffle and two sorts.
        """
        if partition_by:
            return self._merge_partitions(batch, table, keys, order, partition_by[0], sort_within, touched, n_rows)
        if not self.exists(table):
            return self.replace(keep_best(batch, keys, order), table, partition_by, sort_within)
        merged = keep_best(union_by_name([self.read(table), batch]), keys, order)
        return self.replace(merged, table, partition_by, sort_within)

    def _merge_partitions(self, batch, table, keys, order, part, sort_within, values=None, n_rows=None) -> str:
        current = self.current_path(table)
        manifest = self._manifest(current) if current else None
        partitions = dict(manifest["partitions"]) if manifest else {}
        # The distinct partition values of the batch (a short list, such as
        # months) pick the stored partitions to merge with; a first load has
        # none, so it needs no such pass.
        touched, schema = set(), batch.schema
        if partitions:
            held = self.read(table)
            schema = union_by_name([held.limit(0), batch.limit(0)]).schema
            if values is None:
                values = [r[0] for r in batch.select(part).distinct().collect()]
            touched = {_partition_key(v) for v in values}
            if not touched:
                return current
            kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
            if any(kinds[f.name] != f.dataType.simpleString() for f in held.schema.fields):
                touched |= set(partitions)  # a widened column is rewritten everywhere
        candidates = batch
        if current is not None and manifest is None:
            # A table stored as a plain snapshot: merge all of it once, after
            # which it is kept as partitions.
            stored = self.read(table).withColumn(part, F.col(part).cast(batch.schema[part].dataType))
            candidates = union_by_name([stored, batch])
            schema = candidates.schema
        stored_paths = [partitions[k] for k in touched if k in partitions]
        if stored_paths:
            stored = self.spark.read.schema(held.schema).parquet(*stored_paths)
            candidates = union_by_name([stored, batch])
            n_rows = None if n_rows is None else n_rows + stored.count()
        tasks = [] if n_rows is None else [max(self.spark.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS))]
        # Ranges of (partition, sort keys) give each task one or two partitions to
        # write, and a large partition or a hot key several tasks.
        layout = [part, *sort_within]
        if set(layout) <= set(keys):
            # Rows of one key share a range, so they are compared where they are written.
            keys = [*layout, *(k for k in keys if k not in layout)]
            merged = keep_best(candidates.repartitionByRange(*tasks, *keys), keys, order)
        else:
            spread = candidates.repartition(*tasks, *keys) if tasks else candidates
            merged = keep_best(spread, keys, order).repartitionByRange(*tasks, *layout)
        merged = merged.withColumn(PART_COLUMN, F.col(part))
        run = self._next_run(table)
        merged = merged.sortWithinPartitions(PART_COLUMN, *sort_within)
        merged.write.mode("errorifexists").partitionBy(PART_COLUMN).parquet(run)
        partitions |= self._partition_folders(run, PART_COLUMN)
        return self._commit_partitions(table, schema, partitions)

    def _next_run(self, table: str) -> str:
        fs, _, jvm = self._fs(self.table_path(table))
        base = jvm.org.apache.hadoop.fs.Path(self.table_path(table), "data")
        number = 1
        if fs.exists(base):
            runs = [int(s.getPath().getName()[4:]) for s in fs.listStatus(base) if s.getPath().getName().startswith("run=")]
            number = max(runs, default=0) + 1
        return f"{self.table_path(table)}/data/run={number:06d}"

    def _commit_partitions(self, table: str, schema: T.StructType, partitions: dict) -> str:
        snapshot = self._next_path(table)
        self._write_manifest(snapshot, {"schema": schema.json(), "partitions": partitions})
        return snapshot


def _write(df, path, mode, partition_by, sort_within, cluster_by) -> None:
    keys = [F.col(c) for c in (*partition_by, *sort_within)]
    if sort_within:
        # Range partitioning on (partition, sort keys): every task writes one
        # contiguous, sorted slice, so the files of a folder, in part order, are
        # globally sorted. A large partition or a hot key spans many tasks.
        df = df.repartitionByRange(*keys).sortWithinPartitions(*partition_by, *sort_within)
    elif partition_by:
        # One shuffle on the partition columns plus cluster keys.
        df = df.repartition(*[F.col(c) for c in (*partition_by, *cluster_by)])
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _partition_key(value) -> str:
    return NULL_PARTITION if value is None else str(value)


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (row_number over the key)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


_WIDER = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()]


def _nullable(t: T.DataType) -> T.DataType:
    """The same type with every field, element and value allowed to be null."""
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _nullable(f.dataType), True) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_nullable(t.elementType), True)
    if isinstance(t, T.MapType):
        return T.MapType(_nullable(t.keyType), _nullable(t.valueType), True)
    return t


def _widen(a: T.DataType, b: T.DataType) -> T.DataType:
    if a.simpleString() == b.simpleString():
        return _nullable(a)
    if a in _WIDER and b in _WIDER:
        return _WIDER[max(_WIDER.index(a), _WIDER.index(b))]
    if {type(a), type(b)} <= {T.TimestampType, T.TimestampNTZType, T.DateType}:
        return T.TimestampType() if T.TimestampType() in (a, b) else T.TimestampNTZType()
    atomic = (T.StringType, T.BooleanType, *(type(t) for t in _WIDER))
    if isinstance(a, atomic) and isinstance(b, atomic):
        return T.StringType()
    raise TypeError(f"cannot combine column types {a.simpleString()} and {b.simpleString()}")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned on names; missing columns are null, types are widened.

    Numbers widen to the larger numeric type, times to a timestamp, other
    scalars to text, so an int and a double column combine without error.
    Nested types must already agree.
    """
    dfs = list(dfs)
    types: dict[str, T.DataType] = {}
    for df in dfs:
        for field in df.schema.fields:
            types[field.name] = _widen(types[field.name], field.dataType) if field.name in types else field.dataType
    aligned = []
    for df in dfs:
        present = set(df.columns)
        aligned.append(
            df.select(
                *[
                    (F.col(f"`{n}`").cast(t) if n in present else F.lit(None).cast(t)).alias(n)
                    for n, t in types.items()
                ]
            )
        )
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df)
    return out


def skip_loaded(batch: DataFrame, stored: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Drop batch rows whose key is already stored (a left anti join)."""
    if stored is None:
        return batch
    return batch.join(stored.select(*keys).distinct(), list(keys), "left_anti")


def write_routed(store: TableStore, df: DataFrame, table: str, route: str) -> list[str]:
    """Write rows whose target table is named by the data (``route``) in one partitioned write.

    Every route value becomes a table of its own in the store; their names are returned.
    """
    store.replace(df, table, partition_by=[route])
    return store.publish(table, route)


def routed_view(spark: SparkSession, store: TableStore, table: str, route: str, value: str) -> DataFrame:
    """One routed table as a session view named after its route value."""
    view = store.read(table).filter(F.col(route) == value).drop(route)
    view.createOrReplaceTempView(value)
    return view
