"""Steps of a corpus pipeline leave the caller's other columns alone, also those named like their own. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest

from wattframe.llm.mixing import mix_sources
from wattframe.llm.near_duplicates import drop_near_duplicates
from wattframe.llm.personal_data import redact_personal_data
from wattframe.llm.quality import keep_good_documents

OWN_NAMES = ["mix_key", "mix_place", "chosen", "copy", "group", "text_hash", "perplexity", "threshold", "kept", "pii_spans", "pii_strict", "key"]


@pytest.mark.parametrize("step", [mix_sources, drop_near_duplicates, redact_personal_data, "quality"])
def test_clashing_columns_stay(spark, step):
    words = "solar wind grid meter load price heat pump cable plant storage tariff".split()
    rows = [(i, " ".join(random.Random(i).choices(words, k=60)), "en", f"s{i % 3}", *[f"{name} {i}" for name in OWN_NAMES]) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *OWN_NAMES])
    done = keep_good_documents(docs, docs.select("doc_id")) if step == "quality" else step(docs)
    assert done.columns == docs.columns
    kept = done.collect()
    assert kept and all(row[name] == f"{name} {row.doc_id}" for row in kept for name in OWN_NAMES)
