"""Time expressions: fixed-width buckets, multi-format parsing, epochs, zones.

All are native Column expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket origin of the dashboards' time-series database: Monday 2000-01-03.
BUCKET_ORIGIN = "2000-01-03 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def width_micros(width: str | timedelta) -> int:
    """Bucket width as microseconds; accepts timedelta or '15 minutes', '1 day', '7 days'."""
    if isinstance(width, timedelta):
        return int(width / timedelta(microseconds=1))
    number, unit = width.split()
    unit = unit.rstrip("s").lower()
    seconds = {"microsecond": 1e-6, "millisecond": 1e-3, "second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(float(number) * seconds * 1_000_000)


def time_bucket(ts, width: str | timedelta, zoned: bool = False, origin: str = BUCKET_ORIGIN) -> Column:
    """Start of the fixed-width bucket holding ``ts``, buckets aligned to ``origin``.

    Works for ``timestamp_ntz`` (``zoned=False``) and UTC ``timestamp``
    (``zoned=True``) and returns the same type. Empty buckets simply do not
    occur, as in the time-series database the dashboards run on.
    """
    ts = _col(ts)
    step = width_micros(width)
    anchor = F.expr(f"TIMESTAMP'{origin}+00:00'") if zoned else F.expr(f"TIMESTAMP_NTZ'{origin}'")
    offset = F.timestamp_diff("MICROSECOND", anchor, ts)
    start = F.floor(offset / F.lit(step)) * F.lit(step)
    return F.timestamp_add("MICROSECOND", start.cast("long"), anchor)


def parse_timestamp(c, formats: Sequence[str]) -> Column:
    """First format that parses wins; text matching none gives null."""
    c = _col(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])


def parse_timestamp_ntz(c, formats: Sequence[str]) -> Column:
    """As ``parse_timestamp`` but yields local ``timestamp_ntz`` values."""
    c = _col(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)).cast("timestamp_ntz") for f in formats])


def epoch_to_timestamp(c, unit: str = "ms", zoned: bool = False) -> Column:
    """Epoch seconds or milliseconds to a UTC time (``timestamp_ntz`` unless ``zoned``)."""
    c = _col(c)
    out = F.timestamp_millis(c.cast("long")) if unit == "ms" else F.timestamp_seconds(c)
    return out if zoned else out.cast("timestamp_ntz")


def timestamp_to_epoch(c, unit: str = "ms") -> Column:
    c = _col(c).cast("timestamp")
    return F.unix_millis(c) if unit == "ms" else F.unix_seconds(c)


def local_to_utc(c, zone: str = "Europe/Berlin") -> Column:
    """Read a local wall-clock time in ``zone`` and return the UTC instant (``timestamp``)."""
    return F.to_utc_timestamp(_col(c).cast("timestamp_ntz").cast("timestamp"), zone)


def utc_to_local(c, zone: str = "Europe/Berlin") -> Column:
    """UTC instant to the wall-clock time of ``zone`` as ``timestamp_ntz``."""
    return F.from_utc_timestamp(_col(c), zone).cast("timestamp_ntz")


def drop_zone(c) -> Column:
    """UTC ``timestamp`` to the same wall-clock value without zone."""
    return _col(c).cast("timestamp_ntz")
