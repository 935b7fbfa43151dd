"""Spelling variants: words that differ by one letter, each led to its most common form.

One edit changes the count of at most two letters by one. So words are points in a space of
letter counts, k-d trees over these points are searched only in the boxes that one edit can
reach, and the words found there are compared letter by letter. Each pair of lengths has a
search of its own: words of equal length may differ by a replaced letter, those of adjacent
lengths by an inserted one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.shared import documents, durable
from wattframe.workers import ship_by_value

# Letters are those of Latin-1: one byte each, in code-point order.
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
RUN = re.compile(rb"[a-z\xc0-\xff]+")
LOWER = bytes(b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))
SLOT = np.full(256, -1, np.int16)
SLOT[LETTERS] = np.arange(len(LETTERS))

# Words that the trees which deal words to tasks are grown from, over all lengths.
SAMPLE_WORDS = 200_000
# Words of one task's tree, and of its leaves.
CELL_WORDS = 50_000
LEAF_WORDS = 16
# Distinct words a task counts before it hands them on.
HELD_WORDS = 500_000
# Queries that walk a tree together.
QUERY_BLOCK = 4096


def count_words(docs: DataFrame, least_length: int = 7, typo_share: int = 31) -> DataFrame:
    """``word`` and ``n``, its occurrences, in the texts of ``docs`` (``doc_id``, ``text``).

    Words are maximal runs of Latin letters, with A to Z in lower case. To plant slips
    for which the right form is known, about one in ``typo_share`` words of a document
    loses one letter; 0 plants none. Words shorter than ``least_length`` are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                # Characters outside Latin-1 end a run, as does the mark put in their place.
                runs = RUN.findall((text or "").encode("latin-1", "replace").translate(LOWER))
                start = zlib.crc32(b"%d:" % doc_id if doc_id is not None else b":")
                for run, n in Counter(run for run in runs if len(run) >= least_length).items():
                    drawn = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
                    if typo_share and drawn % typo_share == 0:
                        at = drawn % len(run)
                        run = run[:at] + run[at + 1 :]
                    if len(run) >= least_length:
                        held[run] += n
            if len(held) >= HELD_WORDS:
                yield counted(held)
                held.clear()
        yield counted(held)

    words = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def counted(held: Counter[bytes]) -> pa.RecordBatch:
    words = pa.array([word.decode("latin-1") for word in held], pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(held.values(), pa.int64())], ["word", "n"])


class Tree(NamedTuple):
    """A k-d tree: each node parts points by the count of one letter; a leaf has letter -1 and its number as ``most``."""

    letter: np.ndarray
    most: np.ndarray  # points with at most so many of the letter go left, to the next node
    right: np.ndarray
    leaves: int


def letter_codes(words: np.ndarray, length: int) -> np.ndarray:
    """One row of Latin-1 codes for each word of the given length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def blocks(rows: int, length: int) -> Iterator[slice]:
    """Parts of so many rows that temporary arrays stay small for words of any length."""
    size = max(1, min(QUERY_BLOCK, 2**22 // length))
    return (slice(start, start + size) for start in range(0, rows, size))


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """One row of letter counts for each row of Latin-1 codes."""
    counts = np.zeros((len(codes), len(LETTERS)), np.int16 if codes.shape[1] < 2**15 else np.int32)
    for rows in blocks(*codes.shape):
        some = counts[rows]
        cells = np.arange(len(some))[:, None] * len(LETTERS) + SLOT[codes[rows]]
        some[:] = np.bincount(cells.ravel(), minlength=some.size).reshape(some.shape)
    return counts


def grow_tree(points: np.ndarray, leaf: int) -> tuple[Tree, np.ndarray]:
    """A tree with leaves of at most ``leaf`` points, unless these are equal, and the leaf of each point."""
    letter, most, right, leaf_of = [], [], [], np.zeros(len(points), np.int64)
    leaves, waiting = 0, [(np.arange(len(points)), -1)]
    while waiting:
        rows, parent = waiting.pop()
        if parent >= 0:
            right[parent] = len(letter)
        at, cut = -1, leaves
        if len(rows) > leaf:
            found = points[rows]
            # The most even parting at the mean count of any letter.
            middle = found.sum(axis=0, dtype=np.int64) // len(rows)
            left = (found <= middle).sum(axis=0)
            below = (found < middle).sum(axis=0)
            lower = np.abs(2 * below - len(rows)) < np.abs(2 * left - len(rows))
            sizes = np.where(lower, below, left)
            at = int(np.abs(2 * sizes - len(rows)).argmin())
            if 0 < sizes[at] < len(rows):
                cut = int(middle[at]) - int(lower[at])
            else:
                at = -1
        letter.append(at)
        most.append(cut)
        right.append(-1)
        if at < 0:
            leaf_of[rows] = leaves
            leaves += 1
        else:
            goes_left = found[:, at] <= cut
            waiting += [(rows[~goes_left], len(letter) - 1), (rows[goes_left], -1)]
    return Tree(np.array(letter), np.array(most), np.array(right), leaves), leaf_of


def reach(tree: Tree, points: np.ndarray, replace: bool) -> tuple[np.ndarray, np.ndarray]:
    """Points and the leaves that one edit of them can lead to, as two arrays.

    The edit inserts a letter. With ``replace`` it also takes away one that comes earlier
    in the alphabet: the other replacements are found from the other word.
    """
    found = []
    query = np.arange(len(points))
    node, more, less = (np.zeros(len(points), np.int64), np.full(len(points), -1), np.full(len(points), -1))
    while len(query):
        letter = tree.letter[node]
        ended = letter < 0
        found.append((query[ended], tree.most[node[ended]]))
        query, node, more, less, letter = (x[~ended] for x in (query, node, more, less, letter))
        held = points[query, letter] + (more == letter) - (less == letter)
        most = tree.most[node]
        goes_left = held <= most
        steps = [(slice(None), np.where(goes_left, node + 1, tree.right[node]), more, less)]
        gains = np.flatnonzero((held == most) & (more < 0) & (letter > less))
        steps.append((gains, tree.right[node[gains]], letter[gains], less[gains]))
        if replace:
            loses = np.flatnonzero((held == most + 1) & (less < 0) & ((more < 0) | (letter < more)))
            steps.append((loses, node[loses] + 1, more[loses], letter[loses]))
        query = np.concatenate([query[rows] for rows, *_ in steps])
        node, more, less = (np.concatenate([step[i] for step in steps]) for i in (1, 2, 3))
    return np.concatenate([q for q, _ in found]), np.concatenate([leaf for _, leaf in found])


class Cells(NamedTuple):
    """How the words of one length are dealt to tasks: by leaf, and by hash where a leaf can't be parted further."""

    tree: Tree
    parts: np.ndarray

    def homes(self, points: np.ndarray, words: np.ndarray) -> pd.DataFrame:
        node = np.zeros(len(points), np.int64)
        while (inner := np.flatnonzero(self.tree.letter[node] >= 0)).size:
            at = node[inner]
            left = points[inner, self.tree.letter[at]] <= self.tree.most[at]
            node[inner] = np.where(left, at + 1, self.tree.right[at])
        leaf = self.tree.most[node]
        part = [zlib.crc32(word.encode()) % parts for word, parts in zip(words, self.parts[leaf])]
        return pd.DataFrame({"row": np.arange(len(points)), "cell": leaf, "part": part})

    def queries(self, points: np.ndarray, replace: bool) -> pd.DataFrame:
        rows, leaf = reach(self.tree, points, replace)
        copies = self.parts[leaf]
        part = np.arange(copies.sum()) - np.repeat(copies.cumsum() - copies, copies)
        return pd.DataFrame({"row": np.repeat(rows, copies), "cell": np.repeat(leaf, copies), "part": part})


def by_length(words: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
    for length, rows in words.groupby(words["word"].str.len(), sort=True):
        yield int(length), rows.reset_index(drop=True)


def plan_cells(words: DataFrame) -> dict[int, Cells]:
    """Cells for each length, from trees over a sample of about ``SAMPLE_WORDS`` words at most.

    Every word is dealt by them afterwards. Lengths that the sample lacks are one cell each.
    """
    share = min(1.0, SAMPLE_WORDS / max(1, words.count()))
    drawn = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000)
    cells, leaf = {}, max(1, int(CELL_WORDS * share))
    for length, rows in by_length(words.where(drawn & (F.length("word") < 256)).select("word").toPandas()):
        tree, leaf_of = grow_tree(letter_counts(letter_codes(rows["word"].to_numpy(), length)), leaf)
        cells[length] = Cells(tree, -(-np.bincount(leaf_of, minlength=tree.leaves) // leaf))
    return cells


ONE_CELL = Cells(Tree(np.array([-1]), np.array([0]), np.array([-1]), 1), np.array([1]))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that are one inserted, deleted or replaced letter apart.

    Returns ``word``, ``near`` and ``near_n``, each pair in both directions. ``words`` must
    be distinct and of letters alone, as ``count_words`` gives them.
    """
    cells = plan_cells(words)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in by_length(batch):
                points = letter_counts(letter_codes(rows["word"].to_numpy(), length))
                own, longer = cells.get(length, ONE_CELL), cells.get(length + 1, ONE_CELL)
                dealt = [(length, True, own.homes(points, rows["word"].to_numpy()))]
                dealt += [(length, False, own.queries(points, True)), (length + 1, False, longer.queries(points, False))]
                for tree_length, home, places in dealt:
                    yield rows.iloc[places.pop("row")].reset_index(drop=True).join(places).assign(length=tree_length, home=home)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        word, n, home = (rows[c].to_numpy() for c in ("word", "n", "home"))
        length, size = int(rows["length"].iloc[0]), rows["word"].str.len().to_numpy()
        homes, pairs = np.flatnonzero(home), [(np.zeros(0, np.int64),) * 2]
        index = Homes(word[homes]) if len(homes) else None
        for replace in (True, False) if index else ():
            queries = np.flatnonzero(~home & (size == (length if replace else length - 1)))
            one, other = index.one_edit_pairs(word[queries], replace)
            pairs += [(queries[one], homes[other]), (homes[other], queries[one])]
        own, near = (np.concatenate(side) for side in zip(*pairs))
        return pd.DataFrame({"word": word[own], "near": word[near], "near_n": n[near]})

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, cell int, part int, length int, home boolean")
    return dealt.groupBy("length", "cell", "part").applyInPandas(search, "word string, near string, near_n long")


# Each letter has a random number, and a word the sum of its letters' ones. Only few
# differences between two sums can come from one edit; they rule out most pairs.
MARKS = np.random.default_rng(1).integers(0, 2**16, len(LETTERS), np.uint16)


def mark_sums(codes: np.ndarray) -> np.ndarray:
    return MARKS[SLOT[codes]].sum(axis=1, dtype=np.uint16)


class Homes:
    """Words of one length, searched by a k-d tree over their letter counts."""

    def __init__(self, words: np.ndarray):
        self.length = len(words[0])
        codes = letter_codes(words, self.length)
        self.tree, leaf_of = grow_tree(letter_counts(codes), LEAF_WORDS)
        # Words are put in the order of their leaves, so that each leaf is one run.
        self.order = np.argsort(leaf_of, kind="stable")
        self.codes = codes[self.order]
        self.sums = mark_sums(self.codes)
        self.sizes = np.bincount(leaf_of, minlength=self.tree.leaves).astype(np.int32)
        self.starts = self.sizes.cumsum(dtype=np.int32) - self.sizes

    def one_edit_pairs(self, queries: np.ndarray, replace: bool) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``queries`` and of the words that are one edit apart.

        The word has one letter more than the query or, with ``replace``, a later letter in one place.
        """
        codes = letter_codes(queries, self.length - (not replace))
        gained, lost = np.tril_indices(len(LETTERS), -1)
        possible = np.zeros(2**16, bool)
        possible[MARKS[gained] - MARKS[lost] if replace else MARKS] = True
        found = [(np.zeros(0, np.int64),) * 2]
        for rows in blocks(len(queries), self.length):
            query, leaf = reach(self.tree, letter_counts(codes[rows]), replace)
            copies = self.sizes[leaf]
            ends = copies.cumsum(dtype=np.int32)
            home = np.arange(copies.sum(), dtype=np.int32) + np.repeat(self.starts[leaf] - ends + copies, copies)
            likely = np.flatnonzero(possible[self.sums[home] - np.repeat(mark_sums(codes[rows])[query], copies)])
            home, query = home[likely], query[np.searchsorted(ends, likely, "right")] + rows.start
            for some in blocks(len(query), self.length):
                right = is_one_edit(codes[query[some]], self.codes[home[some]])
                found.append((query[some][right], self.order[home[some][right]]))
        return tuple(np.concatenate(side) for side in zip(*found))


def is_one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` is that of ``short`` with one letter inserted or, if as long, replaced by a later one."""
    if short.shape == long.shape:
        return ((short != long).sum(axis=1) == 1) & (short < long).any(axis=1)
    # The inserted letter stands where all before it agree and all after it agree, moved by one.
    edge = np.ones((len(short), 1), bool)
    before = np.hstack([short != long[:, :-1], edge]).argmax(axis=1)
    after = short.shape[1] - np.hstack([edge, short != long[:, 1:]])[:, ::-1].argmax(axis=1)
    return after <= before


def follow_forms(words: DataFrame) -> DataFrame:
    """``word`` and the last form (``root``) that its chain of ``form`` leads to, for words that have one.

    Every form is far more common than the word before it, so chains are short and end.
    """
    links = durable(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        step = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(step, "root", "left")
        if further.where("next IS NOT NULL").isEmpty():
            return links
        links = durable(further.select("word", F.coalesce("next", "root").alias("root")))


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """Lead each word to its most common spelling: ``word, form, root, n, n_near, form_n``.

    ``words`` has distinct ``word`` with ``n``. ``form`` is the near word of largest ``n``
    (of several the first in code-point order), if it is ``times`` as common as the word
    itself; else it and ``form_n`` are null. ``root`` is where following the forms ends, the
    word itself if it has none. ``n_near`` counts all near words.
    """
    words = durable(words)
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = words.join(near, "word", "left")
    leads = -F.col("best.less") >= times * F.col("n")
    formed = durable(
        joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n"))
    )
    rooted = formed.join(follow_forms(formed), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among all words of the documents that come at least twice."""
    return group_spellings(count_words(documents(spark, sf_dir)).where("n >= 2"))


ship_by_value(__name__)
