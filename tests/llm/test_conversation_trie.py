"""The conversation trie against a plain one built from whole sequences. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from wattframe.llm import conversation_trie
from wattframe.llm.shared import durable

TURN = "conv_id long, turn long, role string, text string"


def plain_trie(sequences: dict[int, tuple]) -> dict:
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    trie = {}
    for node in sorted(members, key=len, reverse=True):
        convs = sorted(members[node])
        leaves = sum(below[child][0] for child in children[node]) or 1
        saved = sum(below[child][1] for child in children[node]) + (len(convs) - 1) * (len(node[-1][1].encode()) if node else 0)
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in convs if len(sequences[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        trie[convs[0], len(node)] = (parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return trie


def as_dict(trie) -> dict:
    return {(row[0], row[1]): tuple(row)[2:] for row in trie.collect()}


@pytest.mark.parametrize("part_turns", [1, 256])
def test_trie_of_branches_copies_and_a_long_chain(spark, part_turns, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CHUNK_TURNS", 7)
    monkeypatch.setattr(conversation_trie, "LISTED_IDS", 10)
    draw = random.Random(3)
    sequences = {c: tuple((draw.choice("ab"), draw.choice(["x", "é"])) for _ in range(draw.randrange(6))) for c in range(60)}
    chain = tuple(("a", f"step {i}") for i in range(90))
    sequences |= {100: chain, 101: chain[:50], 102: (*chain[:40], ("b", "off")), **dict.fromkeys(range(200, 240), (("a", "copy"),) * 3)}
    turns = spark.createDataFrame([(c, d + 1, r, t) for c, s in sequences.items() for d, (r, t) in enumerate(s)], "conv_id long, depth long, role string, text string")
    conversations = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    assert as_dict(conversation_trie.build_trie(conversations, turns, part_turns)) == plain_trie(sequences)


def test_registered_trie_on_odd_turns(spark, scratch_dir):
    rows = [(c, t if t else None, "user" if t % 2 == 0 else None, None if (c + t) % 4 == 0 else f"text {(c * t) % 3}") for c in range(23) for t in range(c % 12 + 1) if c != 10]
    rows += [rows[5], rows[5], (7, 3, "tie", "b"), (7, 3, "tie", "a"), (None, 0, "user", "no id")]
    spark.createDataFrame(rows, TURN).write.parquet(f"{scratch_dir}/conversations.parquet")
    held = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            held[conv].append((turn is not None, turn or 0, role or "", text or ""))
    held = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in held.items()}
    opened = {}
    for conv, turns in held.items():
        h = zlib.crc32(str(conv).encode()) % 9
        opened[conv] = (*held.get(conv - conv % 5, [])[:h], *turns[h:])
    assert as_dict(conversation_trie.conversation_openings(spark, scratch_dir)) == plain_trie(opened)


def test_no_conversations(spark):
    turns = durable(conversation_trie.numbered_turns(spark.createDataFrame([], TURN)))
    assert conversation_trie.build_trie(turns.select("conv_id"), conversation_trie.share_openings(turns)).count() == 0
