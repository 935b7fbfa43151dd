"""Grid operators' publications: forecasts, extrapolations, redispatch, balances, activations.

The operators' client returns one frame per publication. Forecast tables are
snapshots (replaced by each load); the others are time series appended per
fetched range, with their column names cleaned. Appends tolerate new or missing
columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wattframe.operators.projection import normalize_names
from wattframe.sinks.tables import TableStore

# Publication → (write mode, name-cleaning profile; None keeps the names).
PUBLICATIONS = {
    "prognose_solar": ("replace", None),
    "prognose_wind": ("replace", None),
    "hochrechnung_solar": ("append", "snake_noparen"),
    "hochrechnung_wind": ("append", "snake_noparen"),
    "vermarktung_inanspruchnahme_ausgleichsenergie": ("append", "snake_noparen"),
    "redispatch": ("append", "lower"),
}


def load_grid_operator_frames(store: TableStore, frames: Mapping[str, DataFrame],
                              publications: Mapping[str, tuple[str, str | None]] = PUBLICATIONS) -> dict[str, str]:
    """Write each fetched frame to its table; returns table → snapshot path written."""
    written = {}
    for name, frame in frames.items():
        mode, profile = publications[name]
        df = normalize_names(frame, profile) if profile else frame
        written[name] = store.replace(df, name) if mode == "replace" else store.append(df, name)
    return written
