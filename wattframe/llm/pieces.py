"""Encoding texts piece by piece: each distinct space-separated piece is encoded once per task.

A tokenizer whose words never cross white space gives a text the ids of its pieces, one
after the other, so a corpus costs one dictionary lookup for most words.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattframe.workers import ship_by_value

ship_by_value(__name__)

KNOWN_PIECES = 600_000  # distinct pieces remembered before the rarer ones are forgotten
BATCH_BYTES = 1_000_000  # text encoded at once


def text_groups(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into parts of bounded text size; null texts become empty ones."""
    group = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0)) // BATCH_BYTES
    for start, end in pairwise([0, *np.flatnonzero(np.diff(group)) + 1, len(group)]):
        # Only this part's texts become Python objects.
        part = batch.slice(start, end - start)
        yield part, [text or "" for text in part.column(column).to_pylist()]


def encode_texts(texts: list[str], known: dict[str, bytes], encode: Callable[[list[str]], list[bytes]]) -> list[bytes]:
    """Packed ids of each text; ``encode`` gets the pieces that ``known`` lacks."""
    # Nothing made here refers to itself, so a search for cycles would only cost time.
    collecting = gc.isenabled()
    gc.disable()
    try:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        distinct = set().union(*split)
        if len(known) > KNOWN_PIECES:
            # Common pieces came early, so the latest ones go.
            while len(known) > KNOWN_PIECES // 2:
                known.popitem()
        new = list(distinct.difference(known))
        known.update(zip(new, encode(new), strict=True))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]
    finally:
        if collecting:
            gc.enable()
