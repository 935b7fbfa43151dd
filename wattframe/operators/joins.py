"""Join helpers: size-checked broadcast, lookups, key probes and rate alignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only after counting it; larger sides stay shuffled.

    The count is one pass over the dimension, which is the point: the size is
    proven before every executor receives a copy.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def lookup_join(df: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "left") -> DataFrame:
    """Equi-join a fact table to a dimension, broadcasting the dimension when it is small."""
    return df.join(broadcast_if_small(dim), on, how)


def keys_with_data(keys: DataFrame, facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keys that have at least one fact row (a left semi join)."""
    return keys.join(facts.select(*on), list(on), "left_semi")
