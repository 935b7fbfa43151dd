"""Spreadsheet workbooks (XLSX) as a cell table.

An XLSX file is a ZIP of XML parts. Each workbook is unpacked in the task that
holds it and every non-empty cell becomes a row (file, sheet, row, col, value)
with 0-based positions; header promotion and pivots are then DataFrame steps.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame

from wattframe.workers import ship_by_value

ship_by_value(__name__)

CELL_SCHEMA = "file string, sheet string, row int, col int, value string"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def workbook_cells(data: bytes) -> list[tuple[str, int, int, str]]:
    """(sheet, row, col, value) of every non-empty cell of one XLSX file."""
    out = []
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        names = set(zf.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")):
                rels[rel.get("Id")] = rel.get("Target").lstrip("/").removeprefix("xl/")
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        for sheet in book.find("m:sheets", _NS):
            target = "xl/" + rels.get(sheet.get(_REL), "")
            if target not in names:
                continue
            root = ET.fromstring(zf.read(target))
            for c in root.iter(f"{{{_NS['m']}}}c"):
                ref, kind = c.get("r"), c.get("t")
                if kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    v = c.find("m:v", _NS)
                    if v is None or v.text is None:
                        continue
                    value = shared[int(v.text)] if kind == "s" else v.text
                row = int(re.search(r"[0-9]+", ref).group(0)) - 1
                out.append((sheet.get("name"), row, _col_index(ref), value))
    return out


def scan_workbooks(files: DataFrame, sheets=None, exclude=(), path: str = "path", content: str = "content") -> DataFrame:
    """Cell rows of many workbooks, unpacked in parallel; pick ``sheets`` or skip ``exclude``."""
    keep = set(sheets) if sheets else None
    skip = set(exclude)

    def unpack(batches):
        for pdf in batches:
            rows = []
            for name, data in zip(pdf[path], pdf[content]):
                for sheet, r, c, v in workbook_cells(data):
                    if (keep is None or sheet in keep) and sheet not in skip:
                        rows.append((name, sheet, r, c, v))
            yield pd.DataFrame(rows, columns=["file", "sheet", "row", "col", "value"])

    return files.select(path, content).mapInPandas(unpack, CELL_SCHEMA)
