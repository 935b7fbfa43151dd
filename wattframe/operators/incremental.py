"""Incremental-load planning as table computations over per-series extents.

A loader knows, per series, the first and latest stored time. These operators
turn that into the ranges still to fetch, cut them into request slices, and
find where each series must resume. ``now`` is always a parameter.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattframe.functions.times import width_micros


def _ts(value: str, zoned: bool) -> Column:
    return F.lit(f"{value}+00:00").cast("timestamp") if zoned else F.lit(value).cast("timestamp_ntz")


def _shift(c: Column, micros: int) -> Column:
    return F.timestamp_add("MICROSECOND", F.lit(micros), c)


def missing_ranges(
    extents: DataFrame,
    keys: Sequence[str],
    begin: str,
    end: str,
    lag: str | timedelta,
    floor: str,
    now: str,
    zoned: bool = True,
    first: str = "first",
    latest: str = "latest",
) -> DataFrame:
    """Ranges each series still needs, as (keys…, kind, range_start, range_end).

    ``backfill`` is [begin, first) when begin < first; ``catch_up`` is
    [latest, end) when latest < end − lag. Both are clamped to
    [floor, now − lag] and dropped when empty. A series with no stored rows
    (null extents) gets the whole [begin, end).
    """
    lag_us = width_micros(lag)
    b, e, fl = _ts(begin, zoned), _ts(end, zoned), _ts(floor, zoned)
    ceiling = _shift(_ts(now, zoned), -lag_us)
    f, la = F.col(first), F.col(latest)
    candidates = F.array(
        F.struct(
            F.lit("backfill").alias("kind"),
            F.when(f.isNull() | (b < f), b).alias("s"),
            F.coalesce(f, e).alias("e"),
        ),
        F.struct(
            F.lit("catch_up").alias("kind"),
            F.when(la.isNotNull() & (la < _shift(e, -lag_us)), la).alias("s"),
            e.alias("e"),
        ),
    )
    out = extents.select(*keys, F.inline(candidates)).filter(F.col("s").isNotNull())
    out = out.select(
        *keys,
        "kind",
        F.greatest(F.col("s"), fl).alias("range_start"),
        F.least(F.col("e"), ceiling).alias("range_end"),
    )
    return out.filter(F.col("range_start") < F.col("range_end"))


def slice_ranges(ranges: DataFrame, span: str | timedelta, start: str = "range_start", end: str = "range_end") -> DataFrame:
    """Cut [start, end) into half-open slices of ``span`` from its start; the last may be shorter."""
    step = width_micros(span)
    n = F.ceil(F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(step)).cast("int")
    idx = F.explode(F.sequence(F.lit(0), n - 1)).alias("_i")
    staged = ranges.select("*", idx)
    slice_start = F.timestamp_add("MICROSECOND", F.col("_i").cast("long") * F.lit(step), F.col(start))
    return staged.select(
        *[c for c in ranges.columns if c not in (start, end)],
        slice_start.alias("slice_start"),
        F.least(F.timestamp_add("MICROSECOND", F.lit(step), slice_start), F.col(end)).alias("slice_end"),
    )


def calendar_batches(days: DataFrame, day: str = "day", hours: str | None = None, n: int = 8) -> DataFrame:
    """Group request days into batches of at most ``n`` days within one month.

    Returns (month, batch, days, hours): days sorted; ``hours`` carries the
    remaining hours of an incomplete day when a column of them is given.
    """
    month = F.trunc(F.col(day), "month")
    w = Window.partitionBy(month).orderBy(day)
    numbered = days.withColumn("_month", month).withColumn("_batch", F.floor((F.row_number().over(w) - 1) / n))
    payload = [F.col(day)] + ([F.col(hours)] if hours else [])
    return numbered.groupBy("_month", "_batch").agg(
        F.sort_array(F.collect_list(F.struct(*payload))).alias("_items")
    ).select(
        F.col("_month").alias("month"),
        F.col("_batch").cast("int").alias("batch"),
        F.col(f"_items.{day}").alias("days"),
        *([F.col(f"_items.{hours}").alias("hours")] if hours else []),
    )


def resume_per_key(
    batch: DataFrame, stored_latest: DataFrame, keys: Sequence[str], time: str, step: str | timedelta, default: str | None = None
) -> DataFrame:
    """Keep batch rows at or after each key's latest stored time plus ``step``.

    Keys not stored yet keep all rows (or rows from ``default`` on). Each key has
    its own cursor; no key borrows another's.
    """
    step_us = width_micros(step)
    cursor = stored_latest.select(*keys, _shift(F.col("latest"), step_us).alias("_resume"))
    joined = batch.join(cursor, list(keys), "left")
    start = F.col("_resume")
    if default is not None:
        start = F.coalesce(start, F.lit(default).cast(batch.schema[time].dataType))
    return joined.filter(start.isNull() | (F.col(time) >= start)).drop("_resume")


def backfill_until_gap(available: DataFrame, keys: Sequence[str], day: str, first: str, floor: str) -> DataFrame:
    """Days to backfill: consecutive available days going back from ``first``.

    Walks backward from the day before each series' first stored day and stops
    at the first day that is not available, or at ``floor``. Gaps and islands:
    within an unbroken run, (first − day) equals the row number.
    """
    cand = available.filter((F.col(day) < F.col(first)) & (F.col(day) >= F.lit(floor).cast("date")))
    w = Window.partitionBy(*keys).orderBy(F.col(day).desc())
    ranked = cand.withColumn("_rn", F.row_number().over(w))
    return ranked.filter(F.datediff(F.col(first), F.col(day)) == F.col("_rn")).drop("_rn")
