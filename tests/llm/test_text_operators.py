"""Corpus operators on small rows, against plain versions of the same rules.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wattframe.llm import mixing, near_duplicates, page_text, personal_data, pieces, quality, token_counts, token_store, word_bpe

WORDS = "solar wind grid meter load price heat pump cable plant storage tariff zone hour peak north river coast field tower".split()
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices([a + b for a in WORDS for b in WORDS], k=n)


def odd_documents(spark):
    texts = [None, "", " \n\t ", "a", "a b", "A B", "Grid grid " * 500, "x" * 50_000, "é 日本 😀 ½ Σας", "same row", "same row"]
    rows = [(i if i < 9 else 9, t, "en" if i % 2 else None, None if i % 3 else "s", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "en", "s", None)], DOCUMENT)


# near duplicates


def groups_by_hand(rows, words, percent):
    def shingles(text):
        parts = (text or "").encode().lower().split()
        k = min(words, len(parts))
        return frozenset(tuple(parts[i : i + k]) for i in range(len(parts) - k + 1)) if parts else frozenset()

    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups_match_all_pairs(spark, words, percent):
    rows, rng = [], random.Random(words)
    for family in range(12):
        base = prose(family, 30 + 20 * family)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randrange(99))
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, "one two"), (901, "ONE  two"), (902, "one"), (903, ""), (904, None), (905, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_hand(rows, words, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_clusters_cut_into_slices_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLICE_SHINGLES", 300)
    base = prose(1, 80)
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_hand(rows, 3, 85)


def test_near_duplicates_of_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    found = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (9, 9)} <= found
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


# mixing


def test_one_row_of_each_group_stays(spark):
    one, two = (" ".join(prose(seed, 80)) for seed in (1, 2))
    rows = [(5, one), (5, one), (7, one), (None, one), (5, one + " end"), (None, two), (None, two), (8, None), (8, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCUMENT)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = Counter((r.doc_id, (r.text or "")[:30]) for r in kept.collect())
    assert found == {(5, one[:30]): 1, (None, two[:30]): 1, (8, ""): 2}


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), "en", rng.choice(["a", "b", "c", "c", "c", None]), 0) for i in range(3000)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, DOCUMENT)).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in plan:
        assert r.size == len(rows[r.doc_id][1].split()) and len(r.shards) <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * len(r.shards)
        targets[r.source] = r.target
    # By hand: weights 3, 1, 2, 3 share 1.5 times everything, at most twice a source.
    weights, left, open_ = dict(zip(["a", "b", "c", None], (3, 1, 2, 3), strict=True)), 1.5 * sum(sizes.values()), {*sizes}
    expected = {}
    while above := {s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 2 * sizes[s]}:
        expected |= {s: 2.0 * sizes[s] for s in above}
        left, open_ = left - sum(2 * sizes[s] for s in above), open_ - above
    expected |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 5 for s in sizes)


def test_quotas_are_split_exactly_among_shards(spark):
    quotas = {"a": 40, "b": 0, None: 7, "c": 200}
    rows = mixing.split_quotas(spark.createDataFrame([*quotas.items()], "source string, quota long"), 8, seed=3).collect()
    shards, ranges = Counter(), defaultdict(list)
    for r in rows:
        shards[r.shard] += r.n
        ranges[r.source] += range(r["first"], r["first"] + r.n)
    assert {s: sorted(ranges[s]) for s in quotas} == {s: [*range(n)] for s, n in quotas.items()}
    assert len(shards) == 8 and max(shards.values()) - min(shards.values()) <= 1


def test_mix_repeats_and_odd_rows(spark):
    docs = odd_documents(spark)
    first, again = (sorted(map(str, mixing.mix_sources(docs).collect())) for _ in range(2))
    assert first == again
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.plan_mix(docs).count() == docs.count()
    assert mixing.plan_mix(docs.limit(0)).count() == 0


# personal data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_the_score_learns_from_every_candidate(spark):
    """More candidates than any sample held, with ten digits if right and four if wrong."""
    digits = "if(id % 3 = 0, lpad(id % 10000, 4, '7'), lpad(id, 10, '7'))"
    span = f"named_struct('kind', 'phone', 'start', int(id), 'end', int(id) + 9, 'valid', id % 3 <> 0, 'value', {digits}, 'before', '', 'after', '')"
    candidates = spark.range(60_000).selectExpr(f"array({span}) as pii_strict")
    assert personal_data.count_formats(candidates).groupBy().sum("n").first()[0] == 60_000
    score, least = personal_data.fit_score(candidates)
    judged = candidates.selectExpr("explode(pii_strict) as c").selectExpr("c.valid", f"{score} >= {least}D as counts").distinct().collect()
    assert {row[:] for row in judged} == {(True, True), (False, False)}


def test_trees_place_splits_by_all_rows():
    # Spark samples the larger of 10,000 and the squared number of bins.
    assert all(max(personal_data.tree_bins(n) ** 2, 10_000) >= n for n in (0, 10_000, 10_001, 65_536, 3_000_000))


def test_trees_read_few_partitions(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(personal_data, "fit_trees", lambda formats, features: seen.append(formats.rdd.getNumPartitions()) or "0D")
    # Made-up addresses, half of them impossible.
    texts = [(i, f"host {i % 250}.1.{i}.{9 if i % 2 else 999} up") for i in range(200)]
    found = personal_data.with_candidates(spark.createDataFrame(texts, "doc_id long, text string"), "text").repartition(50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        personal_data.fit_score(found)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert seen and max(seen) <= personal_data.FORMAT_TASKS


def test_redaction_learns_from_every_document(spark, monkeypatch):
    counted, count = [], personal_data.count_formats
    monkeypatch.setattr(personal_data, "count_formats", lambda c: counted.append(count(c).groupBy().sum("n").first()[0]) or count(c))
    docs = spark.range(45_000).selectExpr("id as doc_id", "concat('call +49 ', 100000000 + id) as text")
    assert personal_data.redact_personal_data(docs).where("text = 'call [PHONE]'").count() == 45_000
    assert counted == [45_000]


def test_personal_data_matches_plain_rules(spark):
    rng = random.Random(2)
    parts = ["a.b@c.de", "x@y", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "1.2.3.4", "1.2.3.400", "00001.2.3.4", "😀", "é", "@", ".", "+", "-", "_x@d.e", "7", " ", "\n", "word"]
    texts = [None, "", "." * 3000, "9" * 30_000, "x" * 100_000 + "@" + "y." * 2000, *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400))]
    found = personal_data.find_personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    for row in found:
        text = texts[row.doc_id] or ""
        expected = [(kind, m.start(), m.end()) for kind, rule in RULES.items() for m in re.finditer(rule, text) if passes(kind, m[0])]
        assert [tuple(s) for s in row.base] == expected
        assert {*map(tuple, row.base)} <= {*map(tuple, row.spans)}


def test_redaction_keeps_everything_else(spark):
    rows = [(1, "mail a@b.com or +1 (017) 555-7713, now", "en", "s", 1), (2, "clean text 12", "en", "s", 2), (3, None, "en", "s", 3)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    redacted = personal_data.redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert {r.doc_id: r.text for r in redacted.collect()} == {1: "mail [EMAIL] or [PHONE], now", 2: "clean text 12", 3: None}
    assert personal_data.redact_personal_data(docs.limit(0)).count() == 0


# tokens


def test_word_bpe_equals_the_library(tokenizer_file):
    rng, letters = random.Random(3), "aaabcdehnostuvwxyzAÉéΣσςİß'012 9\t\n\r\x1c\x85\xa0　́,.!?-_<|>日本한글𝔘😀ǅﬁ\x00"
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(5000)]
    texts += ["<|endoftext|>a <|startoftext|>", "it's we'll I'M", "a" * 5000, "ab" * 500, "", " "]
    library, own, known = Tokenizer.from_file(tokenizer_file), None, {}
    with open(tokenizer_file, encoding="utf-8") as file:
        own = word_bpe.WordBpe(file.read())
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        packed = word_bpe.encode_texts([text], known, own.encode)[0]
        assert np.frombuffer(packed, "<u4").tolist() == expected.ids
        assert own.decode(packed) == library.decode(expected.ids, skip_special_tokens=False)


def test_encoding_keeps_columns_and_replaces_clashing_ones(spark, tokenizer_file):
    docs = odd_documents(spark).selectExpr("*", "'old' as decoded", "1 as block")
    encoded = word_bpe.encode_documents(docs, tokenizer_file)
    assert encoded.columns == [*(c for c in docs.columns if c != "decoded"), "token_ids", "n_tokens", "decoded"]
    assert {r.decoded for r in encoded.where("text is null or text = ''").collect()} == {""}
    assert encoded.count() == docs.count()


def test_token_store_round_trip(spark, tokenizer_file, scratch_dir, monkeypatch):
    docs = odd_documents(spark).unionByName(spark.createDataFrame([(100 + i, " ".join(prose(i, i)), "en", "s", 0) for i in range(60)], DOCUMENT))
    token_store.write_token_store(docs, f"{scratch_dir}/store", tokenizer_file, end_id=1)
    library = Tokenizer.from_file(tokenizer_file)
    rows = sorted(((r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or "") for r in docs.collect()))
    start, expected = 0, []
    for has_id, doc_id, _, text in rows:
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id if has_id else None, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = sorted(map(tuple, token_store.stored_documents(spark, f"{scratch_dir}/store").collect()), key=lambda r: r[1])
    assert found == expected
    picked = token_store.read_documents(spark, f"{scratch_dir}/store", [130, 9, 5000]).collect()
    assert Counter(r.doc_id for r in picked) == {130: 1, 9: 2}
    assert next(r.token_ids for r in picked if r.doc_id == 130) == [*library.encode(" ".join(prose(30, 30)), add_special_tokens=False).ids, 1]


def test_perfect_hash_is_minimal_and_finds_every_key():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    levels, slots = token_store.perfect_hash(keys)
    assert sorted(slots.tolist()) == [*range(len(keys))]
    assert (token_store.find_slots(levels, keys) == slots).all()


def test_documents_are_stitched_across_blocks(spark):
    rng = random.Random(4)
    files = {"a": [rng.choice([0, 0, 5, 6, 7, 8]) for _ in range(997)] + [5], "b": [0, 0, 0], "c": [9] * 50, "d": []}
    rows = [(name, at // 10, np.array(ids[at : at + 10], "<u2").tobytes(), 1) for name, ids in files.items() for at in range(0, len(ids) or 1, 10)]
    found = token_counts.document_lengths(spark.createDataFrame([*rows, ("b", 1, None, 1)], "file string, block long, ids binary, ends int"), end_id=0).collect()
    expected = []
    for name, ids in files.items():
        start = 0
        for number, end in enumerate([i + 1 for i, x in enumerate(ids) if x == 0] + [len(ids)]):
            if end > start:
                expected.append((name, number, start, end - start, ids[end - 1] == 0))
            start = end
    assert sorted(map(tuple, found)) == sorted(expected)


def test_texts_are_encoded_in_small_parts(monkeypatch):
    monkeypatch.setattr(pieces, "BATCH_BYTES", 10)
    monkeypatch.setattr(pieces, "KNOWN_PIECES", 4)
    texts = ["the grid", None, "", "the meter", "é" * 30, "the load", "a b c d", "the"]
    parts = [*pieces.text_groups(pa.RecordBatch.from_pydict({"text": texts}), "text")]
    assert len(parts) > 3 and all(part.num_rows == len(found) for part, found in parts)
    assert [t for _, found in parts for t in found] == [t or "" for t in texts]
    nothing = pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())})
    assert sum(len(found) for _, found in pieces.text_groups(nothing, "text")) == 0

    known, asked = {}, []
    for _, found in parts:
        encoded = pieces.encode_texts(found, known, lambda new: asked.extend(new) or [f"<{w}>".encode() for w in new])
        assert encoded == ["".join(f"<{w}>" for w in t.split(" ")).encode() for t in found]
    assert asked.count("the") <= 2


def test_waiting_workers_hold_no_encoded_words(spark, tokenizer_file):
    docs = spark.range(16).selectExpr("id doc_id", "concat('meter ', id) text")
    assert word_bpe.encode_documents(docs, tokenizer_file).where("n_tokens > 0").count() == 16

    def held(frames):
        encoders = sys.modules["kept_in_worker"].objects.values() if "kept_in_worker" in sys.modules else []
        sizes = [len(e.known) + len(e.known_pieces) for e in encoders if type(e).__name__ == "WordBpe"]
        for frame in frames:
            yield frame.assign(id=max(sizes, default=-1))

    assert {r.id for r in spark.range(0, 64, 1, 8).mapInPandas(held, "id long").collect()} <= {-1, 0}


# pages

SHELL = '<html><head><title>t</title><script>if (a<b) "</p>"</script></head><body><nav><a href="/">Home {0}</a></nav><div class="cookie-notice">We use cookies</div><div class="{1}">{2}</div><aside>More {0}</aside><div id="comments"><p>Nice {0}</p></div><footer>&copy; site</footer></body></html>'


def test_main_text_without_semantic_tags(spark):
    pages = [(i, "http://a.example/x", SHELL.format(i, "content", f"<h1>T&amp;{i}</h1><p>Some <b>bold</b>\n text{i}<br>next<p>{'long ' * 40}"), 0) for i in range(9)]
    found = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, slots int")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"T&{i}\n\nSome bold text{i} next\n\n{('long ' * 40).strip()}" for i in range(9)}


def test_main_text_of_odd_pages(spark):
    pages = [(1, None, None), (2, "", ""), (3, "x", "plain words"), (4, "http://b.example", "<article><p>unclosed <script>x"), (5, "http://b.example", "<nav>only menu</nav>")]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert (found[1], found[2], found[3], found[5]) == ("", "", "plain words", "")
    assert found[4].startswith("unclosed")


def texts_of(spark, *pages):
    rows = [(i, "http://a.example/x", page) for i, page in enumerate(pages)]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    return [found[i].split("\n\n") for i in range(len(pages))]


def test_main_text_keeps_all_parts_of_an_article(spark):
    page = '<body><nav>Menu</nav><article><header><h1>Title {0}</h1></header><div class="content"><p>{1}</p></div></article></body>'
    texts = [" ".join(prose(i, 60)) for i in range(5)]
    assert texts_of(spark, *(page.format(i, t) for i, t in enumerate(texts))) == [[f"Title {i}", t] for i, t in enumerate(texts)]
    listed = f"<article><p>Before</p><ul><li>{texts[0]}</li></ul><p>After</p></article>"
    assert texts_of(spark, listed) == [["Before", texts[0], "After"]]


def test_hints_in_class_names_do_not_drop_the_article(spark):
    texts = [" ".join(prose(i, 200)) for i in range(5)]
    wrapped = '<body><div class="wrap has-sidebar"><div class="ad">Buy {0}</div><div class="text"><p>{1}</p></div></div></body>'
    headed = '<body><div class="post"><div class="post-header"><h1>Title {0}</h1></div><p>{1}</p></div><div class="ad">Buy {0}</div></body>'
    for n in (1, 5):
        assert texts_of(spark, *(wrapped.format(i, t) for i, t in enumerate(texts[:n]))) == [[t] for t in texts[:n]]
        assert texts_of(spark, *(headed.format(i, t) for i, t in enumerate(texts[:n]))) == [[f"Title {i}", t] for i, t in enumerate(texts[:n])]


def test_texts_on_all_pages_of_a_host_are_no_main_text(spark):
    texts = [" ".join(prose(i, 60)) for i in range(10)]
    page = "<body><article><h1>Title {0}</h1><p>Read our new terms.</p><p>{1}</p></article></body>"
    copies = [page.format(n, texts[0]) for n in (0, 0, 0, 0, 20, 21)]
    pages = [*copies, *(page.format(i, texts[i]) for i in range(1, 10))]
    expected = [[f"Title {n}", texts[0]] for n in (0, 0, 0, 0, 20, 21)] + [[f"Title {i}", texts[i]] for i in range(1, 10)]
    assert texts_of(spark, *pages) == expected


# quality


def test_toxic_documents_are_not_trusted(spark, scratch_dir):
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 1, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    assert sorted(r.doc_id for r in quality.trusted_documents(spark, scratch_dir).collect()) == [1, 4]


def test_quality_model_tells_junk_from_unseen_prose(spark):
    good = [(i, " ".join(prose(i, 150)), "en", "s", 0) for i in range(120)]
    junk = [(1000 + i, "".join(random.Random(i).choices("#$%&*!|~^", k=900)), "en", "s", 0) for i in range(30)]
    docs = spark.createDataFrame([*good, *junk], DOCUMENT)
    trusted = docs.where("doc_id < 60").select("doc_id")
    verdicts = {r.doc_id: r.kept for r in quality.score_quality(docs, trusted).collect()}
    assert not any(verdicts[i] for i, *_ in junk)
    assert sum(verdicts[i] for i, *_ in good) >= 110
    assert quality.keep_good_documents(docs, trusted).columns == docs.columns


def test_trigram_counts_add_up_over_parts(spark, monkeypatch):
    monkeypatch.setattr(quality, "HELD_GRAMS", 5)
    docs = spark.createDataFrame([("abab",), ("abc",), (None,), ("abab",)], "text string").coalesce(1)
    counts = {r.gram.to_bytes(3): r.n for r in quality.count_trigrams(docs).collect()}
    assert counts == {b"\n\na": 3, b"\nab": 3, b"aba": 2, b"bab": 2, b"ab\n": 2, b"abc": 1, b"bc\n": 1, b"\n\n\n": 1}


def test_known_word_pairs_lower_the_perplexity(spark):
    # All made-up words start and end alike, so both orders have the same letters and the same byte trigrams.
    words = [f"a{c}{d}a" for c in "bcdfg" for d in "bcdfg"]
    texts = [*[" ".join(words)] * 3, " ".join(words[:1] + words[1:-1][::-1] + words[-1:]), "", None, "aBBa"]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.perplexity for r in quality.score_quality(docs, docs.where("doc_id < 2")).collect()}
    assert found[0] == found[1] == found[2] < 0.95 * found[3]
    assert found[4] == found[5]


def test_own_word_pairs_are_not_known(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_BYTES", 1000)
    monkeypatch.setattr(quality, "HELD_PAIRS", 150)
    monkeypatch.setattr(quality, "HELD_COUNTS", 150)
    texts = [" ".join(prose(i, 80)) for i in range(11)] + ["x" * 90_000 + " y"]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 8")
    found = {r.doc_id: r.perplexity for r in quality.score_quality(docs, trusted).collect()}

    codes, table, average, n_words = quality.fit_spelling(trusted)
    assert n_words == sum(len(t.split()) for t in texts[:8])

    def surprise(text):
        return float(np.concatenate([*quality.surprises(text.encode(), codes, table)]).sum(dtype=float))

    pairs = [[*zip(t.lower().split(), t.lower().split()[1:], strict=False)] for t in texts]
    spelling = {}
    for text in texts[:8]:
        words = text.split()
        steps = np.cumsum([0, *np.concatenate([*quality.surprises((" ".join(words) + " ").encode(), codes, table)]).astype(float)])
        at = np.cumsum([0, *(len(w) + 1 for w in words)])
        for i, pair in enumerate(zip(words, words[1:], strict=False)):
            key = tuple(w.lower() for w in pair)
            spelling[key] = max(spelling.get(key, 0), steps[at[i + 2]] - steps[at[i]])
    for i, text in enumerate(texts):
        known = Counter(pair for j in range(8) if j != i for pair in pairs[j])
        gain = sum(np.log((known[p] / n_words * np.exp(spelling.get(p, 0)) + 1) / 2) for p in pairs[i])
        total = surprise(text) - gain / 2 + quality.PRIOR_BYTES * average
        assert found[i] == pytest.approx(np.exp(total / (len(text.encode()) + quality.PRIOR_BYTES)), rel=1e-3)


def test_quality_without_trusted_text_keeps_all(spark):
    docs = odd_documents(spark)
    assert quality.score_quality(docs, docs.limit(0)).where("kept").count() == docs.count()
    assert quality.score_quality(docs.limit(0), docs).count() == 0


def test_kneser_ney_probabilities_sum_to_one():
    text = np.frombuffer(b"the grid and the meter and the load " * 20, np.uint8).astype(np.int64)
    grams, counts = np.unique((text[:-2] << 16) | (text[1:-1] << 8) | text[2:], return_counts=True)
    _, table = quality.surprise_table(grams, counts)
    chances = np.exp(-table.astype(float))
    # Symbol 0 stands for all bytes that the text lacks.
    chances[:, :, 0] *= 256 - (table.shape[2] - 1)
    assert np.allclose(chances.sum(axis=2), 1)


def test_set_ids_ignore_order_and_repeats():
    a, b = (near_duplicates.shingle_set(t, 3) for t in ("x y z x y z x y", "X Y Z X Y Z X Y Z"))
    assert near_duplicates.set_id(a) == near_duplicates.set_id(b)
    assert hashlib.sha256(a.tobytes()).digest() == hashlib.sha256(b.tobytes()).digest()
