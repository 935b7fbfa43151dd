"""Shipping of Python-worker code.

Functions that run inside ``mapInPandas`` / ``applyInPandas`` are pickled by
value, so executors run them without the package being installed there.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import Any

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def kept_in_worker(key: Hashable, build: Callable[[], Any]) -> Any:
    """An object that one Python worker builds once and reuses in its later tasks.

    Only for what speeds work up and never changes results, such as dictionaries of known answers.
    """
    kept = sys.modules.setdefault("kept_in_worker", ModuleType("kept_in_worker")).__dict__.setdefault("objects", {})
    if key not in kept:
        kept[key] = build()
    return kept[key]


ship_by_value(__name__)
