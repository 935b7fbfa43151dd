"""Number parsing and unit arithmetic as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c, decimal: str = ".", thousands: str | None = None, strip: tuple[str, ...] = ()) -> Column:
    """Text to double; anything that is not a number (``-``, ``Null``, ``n.a.``, empty) is null.

    ``strip`` removes unit marks such as ``%`` or ``MW`` first; ``thousands`` is
    removed; ``decimal`` becomes the decimal point.
    """
    s = _col(c).cast("string")
    for token in strip:
        s = F.replace(s, F.lit(token), F.lit(""))
    s = F.trim(F.regexp_replace(s, "\\u00a0", " "))
    if thousands:
        s = F.replace(s, F.lit(thousands), F.lit(""))
    if decimal != ".":
        s = F.replace(s, F.lit(decimal), F.lit("."))
    s = F.regexp_replace(s, r"^\s+|\s+$", "")
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def wind_speed(u, v) -> Column:
    """Horizontal wind speed from its zonal and meridional parts (null if either is)."""
    return F.hypot(_col(u), _col(v))


def snap(c, digits: int = 2) -> Column:
    """Round half to even, which removes float noise from grid coordinates."""
    return F.bround(_col(c), digits)


# Unit factors used by the price loaders.
LITRES_PER_BARREL = 159
KWH_PER_LITRE_OIL = 10
KWH_PER_GJ = 1e6 / 3600
KWH_PER_MWH = 1e3


def per_barrel_to_per_kwh(c) -> Column:
    return _col(c) / F.lit(LITRES_PER_BARREL) / F.lit(KWH_PER_LITRE_OIL)


def per_gj_to_per_kwh(c) -> Column:
    return _col(c) / F.lit(KWH_PER_GJ)


def per_mwh_to_per_kwh(c) -> Column:
    return _col(c) / F.lit(KWH_PER_MWH)
