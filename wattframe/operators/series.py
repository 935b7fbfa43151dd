"""Ordered-series operators: previous row, de-accumulation, gap filling, upsampling.

Every operator takes explicit series keys and an explicit order. A series may
be very long (one meter or one cell can carry a large share of all rows), so
the previous-row lookup splits each series into time pieces: the window runs
per (series, piece) and only the last row of each piece crosses to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    cols: Sequence[str],
    piece: Column | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<time>`` and ``prev_<c>``: the previous row of the same series.

    ``piece`` (default: the calendar day of ``time``) splits long series; it
    must be monotone in ``time``. Rows of one series must have distinct times.
    """
    keys = list(keys)
    if piece is None:
        piece = F.to_date(F.col(time))
    staged = df.withColumn("_piece", piece)
    w = Window.partitionBy(*keys, "_piece").orderBy(time)
    staged = staged.withColumn(f"{prefix}{time}", F.lag(time).over(w))
    for c in cols:
        staged = staged.withColumn(f"{prefix}{c}", F.lag(c).over(w))

    # Last row of every piece, then the previous piece's last row. This table
    # has one row per (series, piece), far smaller than the data.
    tails = staged.groupBy(*keys, "_piece").agg(
        F.max_by(F.struct(F.col(time).alias("t"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(cols)]), F.col(time)).alias("_tail")
    )
    tails = tails.withColumn(
        "_before", F.lag("_tail").over(Window.partitionBy(*keys).orderBy("_piece"))
    ).drop("_tail")
    # A null-safe join adds no inferred null filter to the tails side, so both
    # sides keep the same input subtree and Spark reuses its shuffle instead of
    # computing the input twice.
    tails = tails.select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col("_piece").alias("_t_piece"), "_before")
    cond = F.col("_piece").eqNullSafe(F.col("_t_piece"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_t_{k}"))
    joined = staged.join(tails, cond, "left").drop(*[f"_t_{k}" for k in keys], "_t_piece")
    joined = joined.withColumn("_first", F.col(f"{prefix}{time}").isNull())
    first = F.col("_first")
    out = joined.withColumn(f"{prefix}{time}", F.when(first, F.col("_before.t")).otherwise(F.col(f"{prefix}{time}")))
    for i, c in enumerate(cols):
        out = out.withColumn(
            f"{prefix}{c}", F.when(first, F.col(f"_before.c{i}")).otherwise(F.col(f"{prefix}{c}"))
        )
    return out.drop("_piece", "_before", "_first")


def deaccumulate(
    df: DataFrame, value: str, keys: Sequence[str], time: str, out: str, reset_hour: int = 0
) -> DataFrame:
    """Turn a value accumulated since ``reset_hour`` into per-step amounts.

    Difference to the series' previous row; negative differences and nulls
    (missing input, or the first row of a series) become 0, and rows at the
    reset hour are 0.
    """
    with_prev = previous_row(df, keys, time, [value], prefix="_prev_")
    diff = F.col(value) - F.col(f"_prev_{value}")
    step = (
        F.when(F.hour(time) == reset_hour, F.lit(0.0))
        .when(diff.isNull(), F.lit(0.0))
        .when(diff < 0, F.lit(0.0))
        .otherwise(diff)
    )
    return with_prev.withColumn(out, step).drop(f"_prev_{time}", f"_prev_{value}")


def fill_gaps(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: str, directions: Sequence[str] = ("forward", "backward")
) -> DataFrame:
    """Fill nulls from neighbouring rows of the same series, in the given order of passes.

    ``forward`` carries the last non-null value down; ``backward`` carries the
    next one up. The order of the passes matters at the series' edges.
    """
    keys = list(keys)
    out = df
    for direction in directions:
        if direction == "forward":
            w = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)
        else:
            w = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
        for c in cols:
            out = out.withColumn(c, F.last(c, ignorenulls=True).over(w))
    return out


def upsample_backfill(df: DataFrame, time: str, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Daily axis from the first to the last date of each series.

    A day without a row takes the next existing row, even if that row's value is
    null (pandas' ``resample('D').bfill()`` semantics).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(time)
    prev = df.withColumn("_prev", F.lag(time).over(w))
    start = F.coalesce(F.date_add(F.col("_prev"), 1), F.col(time))
    days = prev.withColumn("_day", F.explode(F.sequence(start, F.col(time))))
    return days.select(*keys, F.col("_day").alias(time), *value_cols)
