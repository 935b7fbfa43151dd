"""Projections and row filters: name cleaning, aliases, null tokens, typed casts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# German letters written out in identifiers.
UMLAUTS = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss", "Ä": "ae", "Ö": "oe", "Ü": "ue"}


def _snake(name: str) -> str:
    return name.lower().replace(" ", "_")


def _snake_noparen(name: str) -> str:
    return _snake(name).replace("(", "").replace(")", "")


def _whitespace(name: str) -> str:
    return re.sub(r"\s+", " ", name.replace("\u00a0", " ")).strip()


def _identifier(name: str) -> str:
    s = name.strip().lower()
    for k, v in UMLAUTS.items():
        s = s.replace(k, v)
    s = re.sub(r"[\[\]()]", "", s)
    s = re.sub(r"[^0-9a-z]+", "_", s)
    return s.strip("_")


PROFILES = {
    "snake": _snake,
    "snake_noparen": _snake_noparen,
    "whitespace": _whitespace,
    "lower": str.lower,
    "registry": lambda n: n.replace("MaStR", "Mastr"),
    "identifier": _identifier,
}


def clean_name(name: str, profile: str) -> str:
    return PROFILES[profile](name)


def measure_name(header: Column) -> Column:
    """Name of a measure from a header ``<words>_[<unit>]``: its words, then the unit as one word per fraction.

    What is above the unit's first bar stands apart from what is below it, so ``EUR/MW`` and
    ``(EUR/MW)/h`` become ``eur_mw`` and ``eur_mwh``.
    """
    words = F.regexp_extract_all(F.lower(F.regexp_extract(header, r"^([^\[]*)", 1)), F.lit("[a-z0-9]+"), 0)
    unit = F.regexp_extract_all(F.lower(F.regexp_extract(header, r"\[(.*)\]", 1)), F.lit("[a-z%]+"), 0)
    below = F.array_join(F.slice(unit, 2, F.greatest(F.size(unit), F.lit(1))), "")
    return F.array_join(F.concat(words, F.slice(unit, 1, 1), F.when(below != "", F.array(below)).otherwise(F.array())), "_")


def normalize_names(df: DataFrame, profile: str) -> DataFrame:
    """Rename every column by a cleaning profile; two columns mapping to one name is an error."""
    names = [clean_name(c, profile) for c in df.columns]
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise ValueError(f"column names collide after cleaning: {sorted(dupes)}")
    return df.toDF(*names)


def identifier_expr(c: Column) -> Column:
    """Column form of the ``identifier`` profile, for header names held in the data."""
    s = F.lower(F.trim(c))
    for k, v in UMLAUTS.items():
        if k.islower():
            s = F.replace(s, F.lit(k), F.lit(v))
    s = F.regexp_replace(s, r"[\[\]()]", "")
    s = F.regexp_replace(s, r"[^0-9a-z]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def alias_columns(df: DataFrame, synonyms: Mapping[str, str]) -> DataFrame:
    """Unify names across releases: old → new; if both exist, the new one wins where set."""
    out = df
    for old, new in synonyms.items():
        if old not in out.columns:
            continue
        if new in out.columns:
            out = out.withColumn(new, F.coalesce(F.col(new), F.col(old))).drop(old)
        else:
            out = out.withColumnRenamed(old, new)
    return out


NULL_TOKENS = ("", "-", "n.a.", "n.e.")


def null_tokens(df: DataFrame, cols: Iterable[str] | None = None, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Turn placeholder text (empty, '-', 'n.a.', 'n.e.') into null."""
    cols = list(cols) if cols is not None else [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(~F.trim(F.col(c)).isin(list(tokens)), F.col(c)) for c in cols})


def drop_null_rows(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how=how, subset=list(subset) if subset else None)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that hold no value at all (one aggregate pass counts every column)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    empty = [c for i, c in enumerate(df.columns) if counts[f"c{i}"] == 0]
    return df.drop(*empty)


def fill_and_clip(df: DataFrame, defaults: Mapping[str, object] | None = None, lower: Mapping[str, float] | None = None) -> DataFrame:
    """Fill nulls with constants, then raise values below a bound to it (nulls stay null)."""
    out = df.fillna(dict(defaults)) if defaults else df
    for c, bound in (lower or {}).items():
        out = out.withColumn(c, F.when(F.col(c) < bound, F.lit(bound)).otherwise(F.col(c)))
    return out


def tag_rows(df: DataFrame, constants: Mapping[str, object], ensure: Mapping[str, str] | None = None) -> DataFrame:
    """Add request context as constant columns and missing columns as typed nulls."""
    out = df.withColumns({k: F.lit(v) for k, v in constants.items()})
    for c, dtype in (ensure or {}).items():
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(dtype))
    return out


def parse_long(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def net_generation(df: DataFrame, aggregated: str = "_actual_aggregated", consumption: str = "_actual_consumption") -> DataFrame:
    """Per technology: aggregated − consumption (nulls as 0); only one side present keeps its sign.

    Technologies pair by their exact stem, so one name that is a prefix of
    another never takes its column.
    """
    stems_a = {c[: -len(aggregated)] for c in df.columns if c.endswith(aggregated)}
    stems_c = {c[: -len(consumption)] for c in df.columns if c.endswith(consumption)}
    others = [c for c in df.columns if not (c.endswith(aggregated) or c.endswith(consumption))]
    exprs = [F.col(f"`{c}`") for c in others]
    for stem in sorted(stems_a | stems_c):
        a = F.coalesce(F.col(f"`{stem}{aggregated}`"), F.lit(0.0)) if stem in stems_a else F.lit(0.0)
        b = F.coalesce(F.col(f"`{stem}{consumption}`"), F.lit(0.0)) if stem in stems_c else F.lit(0.0)
        exprs.append((a - b).alias(stem))
    return df.select(*exprs)


def split_by_suffix(df: DataFrame, key: str, suffixes: Mapping[str, str]) -> dict[str, DataFrame]:
    """Split ``<CC><suffix>`` columns into one frame per suffix with lower-case country columns."""
    out = {}
    for suffix, name in suffixes.items():
        cols = [c for c in df.columns if c.endswith(suffix)]
        out[name] = df.select(key, *[F.col(f"`{c}`").alias(c[: -len(suffix)].lower()) for c in cols])
    return out
