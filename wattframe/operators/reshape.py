"""Reshaping between wide and long layouts, written as single-pass projections.

Wide tables (one column per plant, country, border or measure) are turned long
with ``inline(array(struct …))`` — one pass, no self-joins — and long tables are
turned wide with a pivot over a known list of values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: Sequence[str], var: str = "variable", value: str = "value",
         columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (ids, column) with the column's name in ``var``; nulls are kept."""
    columns = [c for c in (columns or df.columns) if c not in ids]
    return df.unpivot(list(ids), list(columns), var, value)


def melt_multilevel(df: DataFrame, ids: Sequence[str], sep: str = "|", levels: Sequence[str] = ("name", "type"),
                    value: str = "value") -> DataFrame:
    """Columns named ``<level1><sep><level2>`` to rows (ids…, level1, level2, value)."""
    cols = [c for c in df.columns if c not in ids and sep in c]
    entries = [
        F.struct(*[F.lit(part).alias(lv) for part, lv in zip(c.split(sep, len(levels) - 1), levels)],
                 F.col(f"`{c}`").cast("double").alias(value))
        for c in cols
    ]
    return df.select(*ids, F.inline(F.array(*entries)))


def melt_measure_groups(
    df: DataFrame,
    measures: Sequence[str],
    key: str = "area",
    rename: Mapping[str, str] | None = None,
    strip_last_token: bool = False,
    keep_token: str = "total",
) -> DataFrame:
    """``<area>_<measure>`` columns to one row per area with one column per measure.

    Columns that match no measure suffix are identifiers. An area lacking a
    measure gets null there; rows whose measures are all null are dropped.
    With ``strip_last_token`` the area loses its last ``_`` token unless it is
    ``keep_token`` (``germany_country`` → ``germany``).
    """
    rename = dict(rename or {})
    by_area: dict[str, dict[str, str]] = {}
    ids = []
    for c in df.columns:
        m = next((m for m in sorted(measures, key=len, reverse=True) if c.endswith("_" + m)), None)
        if m is None:
            ids.append(c)
            continue
        by_area.setdefault(c[: -len(m) - 1], {})[m] = c
    out_names = [rename.get(m, m) for m in measures]
    entries = []
    for area, cols in by_area.items():
        label = area
        if strip_last_token and area != keep_token and "_" in area:
            label = area.rsplit("_", 1)[0]
        entries.append(
            F.struct(
                F.lit(label).alias(key),
                *[(F.col(f"`{cols[m]}`").try_cast("double") if m in cols else F.lit(None).cast("double")).alias(n)
                  for m, n in zip(measures, out_names)],
            )
        )
    if not entries:
        return df.select(*ids).limit(0)
    long = df.select(*ids, F.inline(F.array(*entries)))
    present = [F.col(n).isNotNull() for n in out_names]
    any_value = present[0]
    for p in present[1:]:
        any_value = any_value | p
    return long.filter(any_value)


def pivot_wide(df: DataFrame, index: Sequence[str], key: str, value: str, keys: Sequence[str]) -> DataFrame:
    """Series side by side: one column per value of ``key`` (given, so no discovery pass)."""
    return df.groupBy(*index).pivot(key, list(keys)).agg(F.first(value, ignorenulls=True))


def transpose_sheets(cells: DataFrame, group: Sequence[str], label_cols: int, header_row: int = 0,
                     labels: Sequence[str] | None = None) -> DataFrame:
    """Indicator rows × year columns to one row per (group…, year) with one column per indicator.

    ``cells`` is (group…, row, col, value). The first ``label_cols`` columns of a
    row form its label (joined with ``_``); the header row gives each value
    column its year (a non-year header gives a null year). The first row with a
    repeated label wins.
    """
    group = list(group)
    header = cells.filter(F.col("row") == header_row).select(
        *group, "col", F.when(F.trim("value").rlike(r"^[0-9]{4}$"), F.trim("value").cast("int")).alias("year")
    )
    body = cells.filter(F.col("row") > header_row)
    label = body.filter(F.col("col") < label_cols).groupBy(*group, "row").agg(
        F.concat_ws("_", F.transform(F.sort_array(F.collect_list(F.struct("col", "value"))), lambda s: s["value"])).alias("label")
    )
    first_row = label.groupBy(*group, "label").agg(F.min("row").alias("row"))
    values = body.filter(F.col("col") >= label_cols).join(first_row.join(label, [*group, "row", "label"]), [*group, "row"])
    joined = values.join(header, [*group, "col"], "left")
    if labels is None:
        labels = sorted(r.label for r in first_row.select("label").distinct().collect())
    return joined.groupBy(*group, "year").pivot("label", list(labels)).agg(F.first("value"))


def flatten_hierarchy(roots: DataFrame, node: str, levels: Sequence[str], context: Sequence[str] = (),
                      children: str = "children", name: str = "name") -> DataFrame:
    """Unnest nested ``children`` level by level; each row names its parent.

    ``node`` is a ``map<string,string>`` column holding one JSON object per row
    (keys lower-cased); nested objects stay JSON text. Returns (level, context…,
    parent, node) for every node below the roots; the roots are not returned.
    """
    current = roots.select(*context, F.col(node)[name].alias("parent"),
                           F.from_json(F.col(node)[children], "array<string>").alias("_children"))
    out = None
    for level in levels:
        nodes = current.select(*context, "parent", F.explode("_children").alias("_child")).select(
            *context, "parent", F.transform_keys(F.from_json("_child", "map<string,string>"), lambda k, v: F.lower(k)).alias(node)
        )
        rows = nodes.select(F.lit(level).alias("level"), *context, "parent", node)
        out = rows if out is None else out.unionByName(rows)
        current = nodes.select(
            *context, F.col(node)[name].alias("parent"), F.from_json(F.col(node)[children], "array<string>").alias("_children")
        ).filter(F.col("_children").isNotNull())
    return out
