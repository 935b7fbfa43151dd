"""Decoders for codes and labels used by the publishers, as Column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country names used by the reserve-tender files, and their two-letter codes.
COUNTRY_CODES = {
    "germany": "DE",
    "austria": "AT",
    "switzerland": "CH",
    "france": "FR",
    "netherlands": "NL",
    "belgium": "BE",
    "slovenia": "SI",
    "denmark": "DK",
    "czech_republic": "CZ",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_values(c, mapping: Mapping[str, str] = COUNTRY_CODES) -> Column:
    """Look a value up in ``mapping`` (unknown values pass through), then upper-case it."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    c = _col(c)
    return F.upper(F.coalesce(F.try_element_at(m, c), c))


# Calculation-method texts of the building typology and their one-letter codes.
METHOD_CODES = {
    "TABULA Berechnungsverfahren / Standardrandbedingungen": "A",
    "TABULA Berechnungsverfahren / korrigiert auf Niveau von Verbrauchswerten": "B",
}


def decode_building_variant(variant, building_class, age, method) -> Column:
    """Renovation state, heating class and id of a building-typology row.

    Third character of the variant code: 1 unrenovated, 2 renovated, else
    modern. Second: 0 gas, 1 biomass, else electricity. The id joins class,
    age span (`` ... `` written ``-``, then ``- ...`` and ``... -`` removed),
    state, heating class and the method code (A standard, B corrected).
    """
    variant = _col(variant)
    state = F.when(F.substring(variant, 3, 1) == "1", F.lit("Unsaniert")).when(
        F.substring(variant, 3, 1) == "2", F.lit("Saniert")
    ).otherwise(F.lit("Modern"))
    fuel = F.when(F.substring(variant, 2, 1) == "0", F.lit("Gas")).when(
        F.substring(variant, 2, 1) == "1", F.lit("Bio")
    ).otherwise(F.lit("Strom"))
    span = F.replace(_col(age), F.lit(" ... "), F.lit("-"))
    span = F.replace(F.replace(span, F.lit("- ..."), F.lit("")), F.lit("... -"), F.lit(""))
    code = _col(method)
    for text, letter in METHOD_CODES.items():
        code = F.replace(code, F.lit(text), F.lit(letter))
    return F.struct(
        state.alias("sanierungsstand"),
        fuel.alias("heizklasse"),
        F.concat_ws("_", _col(building_class), span, state, fuel, code).alias("iwu_id"),
    )


def year_span(c, first_floor: Mapping[int, int] | None = None, open_end: int = 2023) -> Column:
    """(from, to) dates on 1 January from an age label like '1958 ... 1968'.

    From is the first four digits (1859 is read as 1800); to is the trailing
    four digits, else ``open_end``.
    """
    first_floor = dict(first_floor or {1859: 1800})
    c = _col(c)
    start = F.regexp_extract(c, r"([0-9]{4})", 1)
    start_year = F.when(start != "", start.cast("int"))
    for old, new in first_floor.items():
        start_year = F.when(start_year == old, F.lit(new)).otherwise(start_year)
    end = F.regexp_extract(c, r"([0-9]{4})\s*$", 1)
    end_year = F.when(end != "", end.cast("int")).otherwise(F.lit(open_end))
    return F.struct(
        F.make_date(start_year, F.lit(1), F.lit(1)).alias("year_from"),
        F.make_date(end_year, F.lit(1), F.lit(1)).alias("year_to"),
    )


def product_block(product, date_from, date_to) -> Column:
    """Delivery window of a tender product such as ``POS_04_08``.

    The second and third ``_`` parts are the start and end hours added to the
    delivery dates; ``hours`` is the block length used to turn per-MW capacity
    prices into per-MWh.
    """
    product = _col(product)
    start = F.split_part(product, F.lit("_"), F.lit(2)).try_cast("int")
    end = F.split_part(product, F.lit("_"), F.lit(3)).try_cast("int")
    return F.struct(
        F.timestamp_add("HOUR", start, _col(date_from).cast("timestamp_ntz")).alias("date_from"),
        F.timestamp_add("HOUR", end, _col(date_to).cast("timestamp_ntz")).alias("date_to"),
        F.try_subtract(end, start).alias("hours"),
    )
