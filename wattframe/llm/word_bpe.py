"""Byte-pair encoding and decoding with word ends, by speculation and verification.

A word is first cut greedily into the longest vocabulary entries. The guess is right if
and only if no two neighbouring tokens would have merged across their boundary, which is
tested for all pairs of a batch at once. Only words with a failing pair are merged step
by step.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from wattframe.llm.pieces import KNOWN_PIECES, encode_texts, text_groups
from wattframe.llm.shared import documents
from wattframe.workers import kept_in_worker, ship_by_value

ship_by_value(__name__)

NEVER = np.int64(1) << 40
SHORT_WORD = 64  # letters up to which words are merged side by side


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordEncoder:
    """Cuts text into words by a tokenizer's JSON definition and encodes each distinct word once.

    ``encode_words`` gives the packed ids of words that are spelled in the vocabulary's letters.
    """

    def __init__(self, spec: dict, encode_words: Callable[[list[str]], list[bytes]]) -> None:
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_letters()
        self.encode_words = encode_words
        self.known: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}  # kept beside the words by ``encode_texts``

    def split(self, piece: str) -> list[str | int]:
        """Words of a piece, and the ids of special tokens between them."""
        if piece.isascii():
            # Most pieces are one word, or one with a mark after it.
            if piece.isalpha():
                return [piece.lower()]
            if piece[:-1].isalpha() and not piece[-1].isalnum() and piece.isprintable():
                return [piece[:-1].lower(), piece[-1]]
        parts: list[str | int] = []
        for part in self.specials.split(piece) if any(map(piece.__contains__, self.special)) else [piece]:
            if part in self.special:
                parts.append(self.special[part])
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            parts += [part] if part.isalpha() else self.words.findall(part)
        return parts

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece of text as packed little-endian unsigned 32-bit integers."""
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        plans = [self.split(piece) for piece in pieces]
        new = [word for word in set().union(*plans).difference(self.known) if isinstance(word, str)]
        # Printable ASCII stands for itself.
        spelled = [word if word.isascii() and word.isprintable() else "".join(map(self.letters.__getitem__, word.encode("utf-8", "replace"))) for word in new]
        self.known.update(zip(new, self.encode_words(spelled), strict=True))
        known = self.known
        return [
            known[plan[0]] if len(plan) == 1 and plan[0] in known else b"".join([known[p] if isinstance(p, str) else p.to_bytes(4, "little") for p in plan])
            for plan in plans
        ]

    def forget_words(self) -> None:
        """Free the words and pieces encoded so far; the vocabulary stays."""
        self.known.clear()
        self.known_pieces.clear()


class WordBpe(WordEncoder):
    """A byte-level BPE vocabulary whose tokens may end in a word-end suffix, from a tokenizer's JSON."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        super().__init__(spec, self.merge_words)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.names = [""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for name, i in [*self.ids.items(), *self.special.items()]:
            self.names[i] = name
        self.longest = max(len(name.removesuffix(self.suffix)) for name in self.ids)

        n = len(self.names)
        self.rank, self.left, self.right = np.full(n, -1, np.int64), np.arange(n), np.arange(n)
        self.merges: dict[tuple[int, int], int] = {}
        self.made = np.zeros(len(model["merges"]), np.int64)
        for rank, (a, b) in enumerate(m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            pair, made = (self.ids[a], self.ids[b]), self.ids[a + b]
            self.merges[pair], self.made[rank] = rank, made
            self.rank[made], self.left[made], self.right[made] = rank, *pair
        keys = np.array([a * n + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.array([*self.merges.values()], np.int64)[order]

    def guess(self, word: str) -> list[int]:
        """Greedy longest match; every single letter is in the vocabulary."""
        out, at, n = [], 0, len(word)
        while at < n:
            for end in range(min(n, at + self.longest), at, -1):
                found = self.ids.get(word[at:end] + self.suffix if end == n else word[at:end])
                if found is not None:
                    out.append(found)
                    at = end
                    break
            else:
                raise ValueError(f"the vocabulary lacks the letter {word[at]!r}")
        return out

    def stays_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of a and b leaves exactly these two tokens, for each pair.

        Runs the merges backwards: while two parts touch the boundary, no merge of them
        may come before the one that ended their time there.
        """
        apart, live = np.ones(len(a), bool), np.arange(len(a))
        a, b, before = a.copy(), b.copy(), np.full(len(a), NEVER)
        while len(live):
            merged = self.pair_rank(a, b) < before
            apart[live[merged]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go_on = ~merged & ((rank_a >= 0) | (rank_b >= 0))
            # Of two equal merges the left one comes first, so the right one is undone first.
            undo_a = rank_a > rank_b
            a, b, before = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b]), np.where(undo_a, rank_a, rank_b + 1)
            live, a, b, before = live[go_on], a[go_on], b[go_on], before[go_on]
        return apart

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank at which two tokens merge, NEVER if they don't."""
        keys = a * len(self.names) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def letters_of(self, word: str) -> list[int]:
        return [*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + self.suffix]]

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """Exact merging of many short words, one merge in each word per round."""
        ids = np.fromiter((i for w in words for i in self.letters_of(w)), np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[list[int]] = [[] for _ in words]
        while len(ids):
            ranks = np.append(np.where(owner[1:] == owner[:-1], self.pair_rank(ids[:-1], ids[1:]), NEVER), NEVER)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            at = np.flatnonzero((ranks == lowest) & (lowest < NEVER))
            at = at[np.unique(owner[at], return_index=True)[1]]
            ids[at] = self.made[ranks[at]]
            keep = lowest < NEVER
            for start, length in zip(starts[~keep[starts]].tolist(), lengths[~keep[starts]].tolist(), strict=True):
                done[owner[start]] = ids[start : start + length].tolist()
            keep[at + 1] = False
            ids, owner = ids[keep], owner[keep]
        return done

    def merge(self, word: str) -> list[int]:
        """Exact merging of a long word: always the lowest rank next, the leftmost of equals first."""
        ids = self.letters_of(word)
        after, prior = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def candidate(i: int) -> tuple[int, int, int, int] | None:
            j = after[i]
            rank = self.merges.get((ids[i], ids[j])) if j < len(ids) else None
            return None if rank is None else (rank, i, ids[i], ids[j])

        heap = [c for i in range(len(ids)) if (c := candidate(i))]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = int(self.made[rank]), -1
            after[i] = after[j]
            if after[j] < len(ids):
                prior[after[j]] = i
            for k in (prior[i], i):
                if k >= 0 and (c := candidate(k)):
                    heapq.heappush(heap, c)
        return [i for i in ids if i >= 0]

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word, spelled in the vocabulary's letters."""
        if not words:
            return []
        guesses = [self.guess(w) for w in words]
        flat = np.fromiter((t for g in guesses for t in g), np.int64)
        owner = np.repeat(np.arange(len(guesses)), [len(g) for g in guesses])
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = np.unique(owner[inner[~self.stays_apart(flat[inner], flat[inner + 1])]]).tolist()
        short = [i for i in wrong if len(words[i]) <= SHORT_WORD]
        for i, ids in zip(short, self.merge_all([words[i] for i in short]), strict=True):
            guesses[i] = ids
        for i in wrong:
            if len(words[i]) > SHORT_WORD:
                guesses[i] = self.merge(words[i])
        lengths = [4 * len(g) for g in guesses]
        packed, at = np.fromiter((t for g in guesses for t in g), "<u4").tobytes(), 0
        return [packed[at : (at := at + n)] for n in lengths]

    def decode(self, packed: bytes) -> str:
        """Token names with a space between them, special tokens included: this vocabulary has no decoder of its own."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode_documents(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns all columns of ``docs`` (columns of the added names are replaced) and
    ``token_ids`` (packed little-endian unsigned 32-bit integers), ``n_tokens`` and
    ``decoded``. Null and empty texts have no ids and decode to an empty text. Rows are
    handled one by one, so repeated rows and an empty table need no rule of their own.
    ``tokenizer_file`` is read once, where the plan is made.
    """
    added = [StructField("token_ids", BinaryType()), StructField("n_tokens", LongType()), StructField("decoded", StringType())]
    docs = docs.drop(*(f.name for f in added))
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = kept_in_worker(("bpe", definition.value), lambda: WordBpe(definition.value))
        for batch in batches:
            for part, texts in text_groups(batch, text_column):
                ids = encode_texts(texts, bpe.known_pieces, bpe.encode)
                columns = [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([bpe.decode(i) for i in ids], pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *(f.name for f in added)])
        # The worker outlives the task and would hold the words while other steps need the memory.
        bpe.forget_words()
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of all documents."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
