"""Sharding documents along a Hilbert curve, in DataFrame operations only.

Several columns of metadata are each cut into levels that hold about as many rows. The
levels are the coordinates of a cell in a cube, and a Hilbert curve through all cells puts
rows that agree in several columns side by side. Cut into runs, the curve gives shards
that each span a narrow range of every column, so a reader that filters by any of them
skips most files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.llm.shared import documents, durable, ranked

# Levels per column, as a power of two.
BITS = 5
# Values of a column are first counted in this many runs of their order, then in levels.
RUNS = 4096


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed only once."""
    return F.transform(F.array(value), use)[0]


def hilbert_index(cell: Column, dims: int, bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell: an array of ``dims`` longs of ``bits`` bits each.

    Cells next to each other on the curve differ by one in one coordinate. Follows
    Skilling, "Programming the Hilbert curve" (2004). ``dims * bits`` may be 63 at most.
    """

    def unfold(bit: int, i: int) -> Callable[[Column], Column]:
        def step(x: Column) -> Column:
            low, is_set = F.lit(bit - 1), x[i].bitwiseAND(F.lit(bit)) != 0
            swap = x[0].bitwiseXOR(x[i]).bitwiseAND(low)
            first = F.when(is_set, x[0].bitwiseXOR(low)).otherwise(x[0].bitwiseXOR(swap))
            own = F.when(is_set, x[i]).otherwise(x[i].bitwiseXOR(swap))
            return F.array(*[first if j == 0 else own if j == i else x[j] for j in range(dims)])

        return step

    def gray(x: Column) -> Column:
        out = [x[0]]
        for j in range(1, dims):
            out.append(out[-1].bitwiseXOR(x[j]))
        return F.array(*out)

    def flip(x: Column) -> Column:
        turned = F.lit(0).cast("long")
        for b in range(1, bits):
            turned = turned.bitwiseXOR(F.when(x[dims - 1].bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(0))
        return F.transform(x, lambda v: v.bitwiseXOR(turned))

    def weave(x: Column) -> Column:
        places = [F.shiftleft(F.shiftright(x[j], b).bitwiseAND(F.lit(1)), b * dims + dims - 1 - j) for b in range(bits) for j in range(dims)]
        return sum(places[1:], places[0])

    for b in reversed(range(1, bits)):
        for i in range(dims):
            cell = _let(cell, unfold(1 << b, i))
    return _let(_let(_let(cell, gray), flip), weave)


def level_starts(rows: DataFrame, column: str, levels: int) -> list[tuple]:
    """Levels of a column above the lowest, with the value at which each starts: ``levels - 1`` at most.

    A level holds about as many rows as another, unless single values hold more.
    """
    values = durable(ranked(rows.groupBy(column).count(), column))
    number = max(1, values.count())
    runs = values.groupBy(F.floor(F.col("rank") * RUNS / number).alias("run")).agg(F.min(column).alias("start"), F.sum("count").alias("rows"))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    part = F.coalesce(F.sum("rows").over(before), F.lit(0)) / F.sum("rows").over(Window.partitionBy())
    starts = runs.withColumn("level", F.floor(part * levels)).where("start IS NOT NULL").groupBy("level").agg(F.min("start").alias("start"))
    return [(row.level, row.start) for row in starts.where("level > 0").orderBy("level").collect()]


def curve_place(rows: DataFrame, columns: Sequence[str], bits: int = BITS) -> Column:
    """Place of each row's cell on the curve through the levels of ``columns``; null is in the lowest level."""
    cell = []
    for column in columns:
        level = F.lit(0)
        for number, start in level_starts(rows, column, 2**bits):
            level = F.when(F.col(column) >= start, number).otherwise(level)
        cell.append(level.cast("long"))
    return hilbert_index(F.array(*cell), len(columns), bits)


def shard_rows(rows: DataFrame, columns: Sequence[str], shards: int, ties: Sequence[str] = ()) -> DataFrame:
    """Deal ``rows`` to ``shards`` runs of the Hilbert curve through the levels of ``columns``.

    All rows and columns stay, repeated rows too; ``shard`` (from 0) and ``slot`` (the place
    in the shard, from 0 without gaps) are added and replace columns of that name. Shards
    differ by one row at most; with fewer rows than shards some stay empty. Rows of one cell
    follow each other by ``ties``, whatever share of the rows the cell holds. The rows are
    stored once more on the way, so leave wide columns out and see ``write_clustered``.
    """
    packed = durable(rows.select(F.struct("*").alias("row"), *[F.col(c).alias(f"by_{i}") for i, c in enumerate(columns)]))
    place = curve_place(packed, [f"by_{i}" for i in range(len(columns))])
    placed = ranked(packed.select("row", place.alias("place")), "place", *[f"row.{c}" for c in ties])
    number = max(1, packed.count())
    shard = F.expr(f"rank * {shards} div {number}")
    slot = F.col("rank") - F.expr(f"({shard_start(number, shards)})")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return placed.select("row", "rank", shard.alias("shard")).select(*kept, F.col("shard").cast("int").alias("shard"), slot.alias("slot"))


def shard_start(rows: int, shards: int) -> str:
    """Rank of a shard's first row: the smallest whose share of the rows reaches the shard."""
    return f"(shard * {rows} + {shards} - 1) div {shards}"


def write_clustered(rows: DataFrame, columns: Sequence[str], folder: str, files: int) -> None:
    """Write whole rows as Parquet in about ``files`` runs of the curve, moving each row once.

    The statistics of the files then let a filter on any of ``columns`` skip most of them.
    """
    place = curve_place(rows, columns)
    rows.repartitionByRange(files, place, F.xxhash64(*rows.columns)).write.parquet(folder)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, out of 16 with equally many, near others of its source, language and id."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, sf_dir).select("doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = shard_rows(docs, ["source", "lang", "doc_id"], 16, ties=["doc_id"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source", "lang")
