"""Loaders for publisher downloads that arrive as archives, text profiles and workbooks:
grid frequency, synthetic load profiles, appliance loads, national capacities,
balancing-reserve tenders and energy balances.

Each takes the landed files as a DataFrame of (path, content) — or, for folder
trees, a root path — and returns typed rows; wide outputs are pivoted at the
edge from the long rows.
"""

from __future__ import annotations

import re

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.codes import decode_building_variant, map_values, product_block, year_span
from wattframe.functions.numbers import parse_number
from wattframe.operators.projection import alias_columns, measure_name, null_tokens
from wattframe.operators.reshape import melt_measure_groups
from wattframe.operators.series import fill_gaps
from wattframe.sources.archives import scan_archive_members
from wattframe.sources.files import scan_path_tree
from wattframe.sources.text import field, file_lines, scan_csv_preamble


# ------------------------------------------------------------ grid frequency
def grid_frequency(archives: DataFrame) -> DataFrame:
    """(date_time, frequency) from zipped measurement files of two layouts.

    An archive with one member holds ``dd.MM.yyyy HH:mm:ss;50,012`` lines; one
    with several members holds ``yyyy/MM/dd,HH:mm:ss[,label],50.012`` lines.
    Times that do not parse (such as the repeated DST hour ``2A:00:00``) are null.
    """
    members = scan_archive_members(archives, "*")
    lines = file_lines(members, encoding="ISO-8859-1", sep="\n", keep=("member", "n_members")).withColumn(
        "line", F.regexp_replace("line", "\r$", "")
    ).filter(F.trim("line") != "")
    single = F.col("n_members") == 1
    f = F.when(single, F.split("line", ";")).otherwise(F.split("line", ","))
    staged = lines.select(single.alias("single"), f.alias("f"))
    first, second, last = (F.try_element_at("f", F.lit(i)) for i in (1, 2, -1))
    stamp = F.when(
        F.col("single"), F.try_to_timestamp(first, F.lit("dd.MM.yyyy HH:mm:ss"))
    ).otherwise(F.try_to_timestamp(F.concat_ws(" ", first, second), F.lit("yyyy/MM/dd HH:mm:ss")))
    value = F.when(F.col("single"), parse_number(second, decimal=",")).otherwise(parse_number(last))
    return staged.select(stamp.cast("timestamp_ntz").alias("date_time"), value.alias("frequency"))


# ------------------------------------------------------------ synthetic load profiles
PROFILE_TIME_COLUMNS = ("YYYYMMDD", "hhmmss", "unixtimestamp")


def synthetic_profiles(files: DataFrame, header_lines: Mapping[str, int], tables: Mapping[str, str]) -> DataFrame:
    """Long rows (table_name, datetime, column, value) of synthetic profile files.

    ``header_lines`` gives each file's 0-based header line (the lines before are
    a preamble); ``tables`` names its target table, e.g. ``electric_family``.
    Time is the ``unixtimestamp`` column in UTC; date and time text columns and
    unnamed columns are dropped.
    """
    spark = files.sparkSession
    header_df = spark.createDataFrame(
        [(p, int(n), tables[p]) for p, n in header_lines.items()], "path string, header_line int, table_name string"
    )
    lines = file_lines(files, encoding="ISO-8859-1", sep="\n", keep=("path",)).withColumn(
        "line", F.regexp_replace("line", "\r$", "")
    ).join(F.broadcast(header_df), "path", "inner")
    header = lines.filter(F.col("line_no") == F.col("header_line")).select("path", F.split("line", ";").alias("names"))
    data = lines.filter((F.col("line_no") > F.col("header_line")) & (F.trim("line") != "")).select(
        "path", "table_name", F.split("line", ";").alias("fields")
    )
    rows = data.join(header, "path", "inner")
    pairs = F.arrays_zip(F.transform("names", lambda n: F.trim(n)).alias("column"), F.col("fields").alias("raw"))
    long = rows.select(
        "table_name",
        F.timestamp_seconds(field("names", "fields", "unixtimestamp").try_cast("long")).alias("datetime"),
        F.inline(pairs),
    )
    return long.filter(~F.col("column").isin(*PROFILE_TIME_COLUMNS) & (F.col("column") != "")).select(
        "table_name", "datetime", "column", parse_number("raw").alias("value")
    )


# ------------------------------------------------------------ appliance loads
def appliance_loads(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Appliance power rows from a folder tree of CSV files, one file per house.

    The house is the file name without extension; ``Time`` is the reading time
    and ``columns`` (such as Aggregate, Appliance1 …) are read as numbers; the
    epoch column ``Unix`` is dropped.
    """
    files = scan_path_tree(spark, root, "*.csv", exclude="/archive/", parts={"house": r"([^/]+)\.csv$"})
    lines = file_lines(files, encoding="UTF-8", sep="\n", keep=("path", "house")).withColumn(
        "line", F.regexp_replace("line", "\r$", "")
    )
    rows = scan_csv_preamble(lines, 0, sep=",", quote='"')
    typed = rows.join(files.select("path", "house"), "path").select(
        F.try_to_timestamp(field("names", "fields", "Time"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("Time"),
        *[parse_number(field("names", "fields", c)).alias(c) for c in columns],
        "house",
    )
    return typed


# ------------------------------------------------------------ national capacities
def national_capacity(files: DataFrame, numeric: Sequence[str] = ("year", "capacity")) -> DataFrame:
    """Rows of comma-separated capacity tables with headers; ``numeric`` columns as numbers.

    The result has the columns of all files, null where a row's file lacks them.
    """
    lines = file_lines(files, encoding="UTF-8", sep="\n", keep=("path",)).withColumn("line", F.regexp_replace("line", "\r$", ""))
    rows = scan_csv_preamble(lines, 0, sep=",", quote='"')
    headers = rows.select("names").distinct().select(F.posexplode("names").alias("at", "name"))
    names = [r.name for r in headers.groupBy("name").agg(F.min("at").alias("at")).orderBy("at", "name").collect()]
    if not names:
        return rows.limit(0)
    out = []
    for n in names:
        value = field("names", "fields", n)
        out.append((parse_number(value) if n in numeric else F.when(value != "", value)).alias(n))
    return rows.select(*out)


# ------------------------------------------------------------ reserve tenders
TENDER_NULL_TOKENS = ("", "-", "n.a.", "n.e.")
DEMAND_MEASURES = ("demand_mw", "export_limit_mw", "core_portion_mw")
RESULT_MEASURES = ("demand_mw", "settlementcapacity_price_eur_mw", "deficit_surplus_mw")


def workbook_rows(cells: DataFrame, header_row: int = 0) -> DataFrame:
    """Promote a header row: one row per (file, sheet, row) with a map of header → text."""
    header = cells.filter(F.col("row") == header_row).select("file", "sheet", "col", F.col("value").alias("name"))
    body = cells.filter(F.col("row") > header_row).join(header, ["file", "sheet", "col"], "inner")
    return body.groupBy("file", "sheet", "row").agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("cells"))


def tender_results(cells: DataFrame, measures: Sequence[str] = RESULT_MEASURES, sheet: str = "001") -> DataFrame:
    """Tender result rows per area: delivery window from the product, one column per measure.

    Columns are named by ``measure_name``; placeholder text is null; capacity prices per MW are divided by the product's block hours.
    """
    rows = workbook_rows(cells.filter(F.col("sheet") == sheet))

    named = rows.select("file", "row", F.transform_keys("cells", lambda name, value: measure_name(name)).alias("cells"))
    keys = sorted({k for r in named.select(F.explode(F.map_keys("cells")).alias("k")).distinct().collect() for k in [r.k]})
    wide = named.select("file", "row", *[F.col("cells")[k].alias(k) for k in keys])
    wide = alias_columns(null_tokens(wide, keys, TENDER_NULL_TOKENS), {"productname": "product"})
    day_from = F.try_to_timestamp("date_from", F.lit("dd.MM.yyyy")).cast("date")
    day_to = F.try_to_timestamp("date_to", F.lit("dd.MM.yyyy")).cast("date")
    block = product_block("product", day_from, day_to)
    wide = wide.withColumn("_block", block).withColumn("date_from", F.col("_block.date_from")).withColumn(
        "date_to", F.col("_block.date_to")
    )
    # Capacity prices per MW become per MWh over the block; settlement prices stay.
    for k in keys:
        if k.endswith("capacity_price_eur_mw") and "settlement" not in k:
            wide = wide.withColumn(k + "h", F.try_divide(F.col(k).try_cast("double"), F.col("_block.hours"))).drop(k)
    melted = melt_measure_groups(wide.drop("_block"), list(measures), strip_last_token=False)
    area = map_values(F.col("area"))
    return melted.withColumn("area", area)


# ------------------------------------------------------------ energy balances
SKIPPED_SHEETS = ("index", "cover", "RES_hh_eff")


def energy_balances(cells: DataFrame) -> DataFrame:
    """One row per (table, zone, year) per balance workbook sheet, indicators as a map.

    Files are named ``<zone>/<prefix>_<section>_<zone>.xlsx``; the table is
    ``<section>_<sheet>`` in lower case. Balance files use two label columns,
    others one; the first duplicate label wins and a non-year header gives a
    null year.
    """
    kept = cells.filter(~F.col("sheet").isin(*SKIPPED_SHEETS))
    stem = F.regexp_extract("file", r"([^/]+)\.xlsx?$", 1)
    parts = F.split(stem, "_")
    zone = F.try_element_at(parts, F.lit(-1))
    section = F.array_join(F.slice(parts, 2, F.size(parts) - 2), "_")
    staged = kept.withColumn("zone", zone).withColumn("table_name", F.lower(F.concat_ws("_", section, F.col("sheet"))))
    two_labels = F.col("file").rlike("(EnergyBalance|EmissionBalance)")
    return _label_values(staged.filter(~two_labels), 1).unionByName(_label_values(staged.filter(two_labels), 2))


def _label_values(cells: DataFrame, label_cols: int) -> DataFrame:
    """(table_name, zone, year, indicators map) for one label-column layout."""
    group = ["table_name", "zone", "file", "sheet"]
    header = cells.filter(F.col("row") == 0).select(
        *group, "col", F.when(F.trim("value").rlike(r"^[0-9]{4}$"), F.trim("value").cast("int")).alias("year")
    )
    body = cells.filter(F.col("row") > 0)
    label = body.filter(F.col("col") < label_cols).groupBy(*group, "row").agg(
        F.concat_ws("_", F.transform(F.sort_array(F.collect_list(F.struct("col", "value"))), lambda s: F.trim(s["value"]))).alias("label")
    )
    first = label.groupBy(*group, "label").agg(F.min("row").alias("row"))
    values = body.filter(F.col("col") >= label_cols).join(first, [*group, "row"], "inner")
    joined = values.join(header, [*group, "col"], "left")
    # One value per (label, year): several non-year columns share the null year.
    one = joined.groupBy("table_name", "zone", "year", "label").agg(F.first("value", ignorenulls=True).alias("value"))
    return one.groupBy("table_name", "zone", "year").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "value"))).alias("indicators")
    )


# ------------------------------------------------------------ building typology
TYPOLOGY_WIDTH = 24


def building_typology(cells: DataFrame, sheet: str = "DE Tables & Charts", first_col: int = 51,
                      first_row: int = 14) -> DataFrame:
    """Building types of the typology workbook with merged cells filled in.

    Columns ``first_col`` … ``first_col + 23`` from row ``first_row`` on form
    the table, named by the row above it; merged cells (empty below their first row) are filled forward,
    then backward, down each column. Renovation state, heating class, id and
    the age span (from and to, on 1 January) are added.
    """
    table = cells.filter((F.col("sheet") == sheet) & F.col("col").between(first_col, first_col + TYPOLOGY_WIDTH - 1))
    titles = table.filter(F.col("row") == first_row - 1).groupBy("col").agg(F.min("value").alias("value")).collect()
    named = {r["col"]: re.sub(r"\W+", "_", r["value"] or "").strip("_") for r in titles}
    cols = [named.get(c) or f"column_{c}" for c in range(first_col, first_col + TYPOLOGY_WIDTH)]
    cols = [c if cols.index(c) == i else f"{c}_{i}" for i, c in enumerate(cols)]
    method, _, type_class, _, _, age, variant = cols[:7]
    part = table.filter(F.col("row") >= first_row)
    wide = part.groupBy("file", "row").pivot("col", list(range(first_col, first_col + len(cols)))).agg(F.first("value"))
    wide = wide.select("file", "row", *[F.col(f"`{first_col + i}`").alias(c) for i, c in enumerate(cols)])
    filled = fill_gaps(wide, cols, ["file"], "row", ["forward", "backward"])
    decoded = filled.withColumn(
        "_v", decode_building_variant(variant, type_class, age, method)
    ).withColumn("_y", year_span(age))
    return decoded.select(
        *cols[:6],
        F.col("_y.year_from").alias("year_from"),
        F.col("_y.year_to").alias("year_to"),
        *cols[6:],
        F.col("_v.sanierungsstand").alias("renovation_state"),
        F.col("_v.heizklasse").alias("heating_class"),
        F.col("_v.iwu_id").alias("type_id"),
    )
