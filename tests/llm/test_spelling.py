"""Spelling variants against a comparison of all words with all. The words are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from wattframe.llm import spelling

DOCUMENT = "doc_id long, text string, extra string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts: dict[str, int]) -> dict:
    found = {}
    for word, n in counts.items():
        near = sorted((other for other in counts if one_edit(word, other)), key=lambda other: (-counts[other], other))
        form = near[0] if near and counts[near[0]] >= 10 * n else None
        found[word] = form, n, len(near), counts.get(form)
    groups = {}
    for word, (form, n, n_near, form_n) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        groups[word] = form, root, n, n_near, form_n
    return groups


def as_dict(groups) -> dict:
    return {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in groups.collect()}


def words_and_slips(seed: int, number: int) -> dict[str, int]:
    draw, letters = random.Random(seed), "abcdeéÿ"
    counts = {"".join(draw.choices(letters, k=draw.randrange(7, 10))): draw.choice([2, 30, 400]) for _ in range(number)}
    for word in list(counts):
        at = draw.randrange(len(word))
        for slip in (word[:at] + word[at + 1 :], word[:at] + draw.choice(letters) + word[at:], word[:at] + draw.choice(letters) + word[at + 1 :]):
            counts.setdefault(slip, draw.choice([2, 3, 50]))
    return counts


def test_groups_in_one_and_in_many_cells(spark, monkeypatch):
    counts = words_and_slips(5, 250) | {"z" * 300: 2, "z" * 299: 40, "z" * 298 + "y": 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = plain_groups(counts)
    assert as_dict(spelling.group_spellings(words)) == expected
    assert sum(1 for form, *_ in expected.values() if form) > 50
    monkeypatch.setattr(spelling, "CELL_WORDS", 12)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 2)
    assert as_dict(spelling.group_spellings(words)) == expected
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 200)
    assert as_dict(spelling.group_spellings(words)) == expected


def test_words_with_equal_letters_are_parted_by_hash(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 5)
    draw = random.Random(8)
    counts = {"".join(draw.sample("abcdefg", 7)): 2 for _ in range(60)} | {"abcdefgh": 20, "abcdefh": 30}
    assert as_dict(spelling.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"))) == plain_groups(counts)


def test_registered_groups_of_odd_documents(spark, scratch_dir):
    draw = random.Random(2)
    stems = ["Leitungen", "ÉNERGIES", "spannung", "x÷yz×abc", "versorgung", "kurz"]
    texts = [None, "", "日本" * 5, *(" ".join(draw.choices(stems, k=200)) + "😀leitungen,1spannung" for _ in range(30))]
    rows = [(i if i != 9 else None, text, "x") for i, text in enumerate(texts)]
    rows += [rows[5]]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{scratch_dir}/documents.parquet")
    counts = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if drawn % 31 == 0:
                run = run[: drawn % len(run)] + run[drawn % len(run) + 1 :]
            counts[run] += 1
    expected = plain_groups({word: n for word, n in counts.items() if len(word) >= 7 and n >= 2})
    assert as_dict(spelling.document_spellings(spark, scratch_dir)) == expected


def test_no_words(spark):
    assert spelling.group_spellings(spelling.count_words(spark.createDataFrame([], DOCUMENT))).count() == 0
