"""File and payload loaders against plain-Python parsers of the same raw bytes."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
import zipfile
from html.parser import HTMLParser

import pandas as pd
import pyarrow.parquet as pq
import pytest

from wattframe.plans import catalog, industrial, registry


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, data_root) -> str:
    """Each loader is checked on the regular tables and on the odd ones."""
    return f"{data_root}/{request.param}"


def _files(folder: str, prefix: str) -> pd.DataFrame:
    t = pq.read_table(f"{folder}/landed_files.parquet").to_pandas()
    return t[t.path.str.startswith(prefix)]


def _payloads(folder: str, source: str) -> pd.DataFrame:
    p = pq.read_table(f"{folder}/payloads.parquet").to_pandas()
    return p[(p.source == source) & (p.status == 200)]


def _num(text, decimal=","):
    text = (text or "").strip()
    if decimal == ",":
        text = text.replace(".", "").replace(",", ".") if re.search(r",\d", text) else text.replace(",", ".")
    try:
        return float(text)
    except ValueError:
        return None


def test_industrial_loads(spark, source):
    got = industrial.industrial_loads(spark, source).toPandas()
    lines = pq.read_table(f"{source}/load_profiles.parquet").to_pandas()
    lines = lines[lines.line_no > 0]
    start = pd.Timestamp("2015-12-31 23:00:00")
    assert len(got) == 35136 * len(lines)
    for line in lines.line:
        fields = line.split("\t")
        pid = int(fields[0])
        mine = got[got.id == pid].sort_values("timestamp")
        assert mine.timestamp.iloc[0] == start
        vals = [float(v) if v else None for v in fields[1:-1]]
        assert [None if pd.isna(v) else v for v in mine.value] == vals


class _Cells(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows, self.tables, self.cell = [], 0, None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables += 1
        if self.tables == 1 and tag == "tr":
            self.rows.append([])
        if self.tables == 1 and tag in ("td", "th"):
            self.cell = ""

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self.cell is not None and self.tables == 1:
            self.rows[-1].append(" ".join(self.cell.replace("\xa0", " ").split()))
            self.cell = None
        if tag == "table":
            self.tables += 1

    def handle_data(self, data):
        if self.cell is not None:
            self.cell += data


def test_temporal_coverage(spark, source):
    got = {(r.table_name, r.column_name): (r.min_value, r.max_value) for r in catalog.dataset_temporal_coverage(spark, source).collect()}
    mins, maxs = [], []
    for table in ("meter_readings", "gas_flows", "payloads"):
        t = pq.read_table(f"{source}/{table}.parquet")
        for field in t.schema:
            if str(field.type).startswith("timestamp"):
                col = t.column(field.name).to_pandas().dropna()
                lo, hi = col.min(), col.max()
                if getattr(lo, "tzinfo", None):
                    lo, hi = lo.tz_convert("UTC").tz_localize(None), hi.tz_convert("UTC").tz_localize(None)
                assert got[(table, field.name)] == (lo.to_pydatetime(), hi.to_pydatetime())
    overall = got[("OVERALL", None)]
    assert overall[0] == min(v[0] for k, v in got.items() if k[0] != "OVERALL")
    assert overall[1] == max(v[1] for k, v in got.items() if k[0] != "OVERALL")


def test_find_geo_columns(spark, source):
    got = {(r.table_name, r.column_name) for r in catalog.find_geo_columns(spark, source).collect()}
    pattern = re.compile(r"^([lL]at|[lL]aen|[lL]än|[gG]eo|[lL]and|[cC]ountry)")
    want = set()
    for table in catalog.RAW_TABLES:
        for name in pq.read_schema(f"{source}/{table}.parquet").names:
            if pattern.match(name):
                want.add((table, name))
    assert got == want


def test_unit_registry_dates_and_tables(spark, source):
    got = registry.registry_rows(spark, source).select("table_name", "Inbetriebnahmedatum").collect()
    raw = pq.read_table(f"{source}/units.parquet").to_pandas().drop_duplicates()
    assert len(got) == len(raw)
    assert {r.table_name for r in got} == {re.sub(r"_\d+\.xml$", "", s) for s in raw.shard}
    bad = raw.Inbetriebnahmedatum.map(lambda s: pd.to_datetime(s, format="%Y-%m-%d", errors="coerce") if s and s != "0001-01-01" else None)
    n_valid = int(bad.notna().sum()) + int((raw.Inbetriebnahmedatum == "0001-01-01").sum())
    assert sum(r.Inbetriebnahmedatum is not None for r in got) == n_valid
