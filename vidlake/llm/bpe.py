"""Byte-pair encoding by guessing and checking.

Each word is first cut greedily into the longest tokens of the vocabulary. A
sequence of tokens is what merging by rank would give exactly if every two
neighbours are compatible: no merge across their border would have come before
the merges that made them. That is tested for all neighbours of many words at
once in numpy; only words that fail are merged step by step.

The tokenizer file is read on the driver and broadcast (its size does not
depend on the data). It must be a byte-level BPE with end-of-word tokens whose
normalizer lower-cases and whose words match WORD.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

FILE = "word_bpe_49k.json"
END = "</w>"
NEVER = 2 ** 31 - 1

# Letters and digits up to U+024F, where Python and the tokenizer agree on case, composition and classes.
_LATIN = [(chr(c), unicodedata.category(chr(c))[0]) for c in range(0x250)]
LETTERS = "".join(c for c, kind in _LATIN if kind == "L")
DIGITS = "".join(c for c, kind in _LATIN if kind == "N")
WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^\\s{LETTERS}{DIGITS}]+")
NOT_LATIN = re.compile("[^\t\n\r -~¡-ɏ]")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and the tables that the compatibility test needs, with a bounded memory of words."""

    LIMIT = 400_000
    BLOCK = 1 << 20  # characters split into words at a time

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        self.file_text, self._library = file_text, None
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = _byte_letters()
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, k in [*self.ids.items(), *self.special.items()]:
            self.tokens[k] = token
        self.longest = max(map(len, self.ids))
        self.merges: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        self.rank = np.full(size, -1, np.int64)  # when a token is made; -1 for single bytes
        self.parts = np.zeros((2, size), np.int64)
        for k, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, made = self.ids[left], self.ids[right], self.ids[left + right]
            self.merges[a, b] = k
            self.made.append(made)
            if self.rank[made] < 0:
                self.rank[made], self.parts[0, made], self.parts[1, made] = k, a, b
        keys = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.arange(len(keys))[order]
        # A token is safe to guess if merging its own characters gives it back.
        made = np.flatnonzero(self.rank >= 0)
        sound = self.compatible(self.parts[0, made], self.parts[1, made], self.rank[made])
        unsound: set[int] = set()
        for k, fine in sorted(zip(made.tolist(), sound.tolist()), key=lambda x: self.rank[x[0]]):
            if not fine or self.parts[0, k] in unsound or self.parts[1, k] in unsound:
                unsound.add(k)
        self.guessable = {token: k for token, k in self.ids.items() if k not in unsound}
        self.words: dict[str, bytes] = {}  # token ids as 32-bit numbers

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """For each pair of neighbours, whether no merge across their border comes first (of those below ``before``).

        Goes back in time: whichever of the two border tokens was made last is
        taken apart, and each pair that was ever side by side is looked up.
        """
        a, b = a.copy(), b.copy()
        a_ends, b_ends = np.broadcast_to(before, a.shape).copy(), np.broadcast_to(before, a.shape).copy()
        fine = np.ones(len(a), bool)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            key = x << 32 | y
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)
            # Of equal merges the left one comes first: the crossing one before one inside the right token.
            crossing = (rank < a_ends[live]) & (rank <= b_ends[live])
            fine[live] = ~crossing
            rank_x, rank_y = self.rank[x], self.rank[y]
            apart_y = rank_y >= rank_x
            b_ends[live] = np.where(apart_y, rank_y, b_ends[live])
            a_ends[live] = np.where(apart_y, a_ends[live], rank_x)
            b[live] = np.where(apart_y, self.parts[0, y], y)
            a[live] = np.where(apart_y, x, self.parts[1, x])
            live = live[~crossing & (np.maximum(rank_x, rank_y) >= 0)]
        return fine

    def guess(self, letters: str) -> list[int]:
        """Greedy longest match; the last token takes the end of the word."""
        out, at, n, token = [], 0, len(letters), self.guessable.get
        while (last := token(letters[at:] + END)) is None:
            end = min(n - 1, at + self.longest)
            while (found := token(letters[at:end])) is None:
                end -= 1
            out.append(found)
            at = end
        out.append(last)
        return out

    def merge(self, letters: str) -> list[int]:
        """The exact encoding: the merge of lowest rank first, the leftmost on ties."""
        ids = [self.ids[c] for c in letters[:-1]] + [self.ids[letters[-1] + END]]
        if len(ids) > 200:
            return self._merge_long(ids)
        rank_of, made = self.merges.get, self.made
        ranks = [rank_of(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (lowest := min(ranks)) < NEVER:
            k = ranks.index(lowest)
            ids[k:k + 2] = [made[lowest]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank_of((ids[k - 1], ids[k]), NEVER)
            if k < len(ranks):
                ranks[k] = rank_of((ids[k], ids[k + 1]), NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of merges, whose time grows in proportion for words of any length."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def push(k: int) -> None:
            if k >= 0 and after[k] < len(ids) and (rank := self.merges.get((ids[k], ids[after[k]]))) is not None:
                heappush(queue, (rank, k, ids[k], ids[after[k]]))

        queue: list[tuple] = []
        for k in range(len(ids)):
            push(k)
        while queue:
            rank, k, left, right = heappop(queue)
            gone = after[k]
            if ids[k] != left or gone >= len(ids) or ids[gone] != right:
                continue
            ids[k], ids[gone], after[k] = self.made[rank], -1, after[gone]
            if after[k] < len(ids):
                before[after[k]] = k
            push(before[k])
            push(k)
        return [k for k in ids if k >= 0]

    def learn(self, words: set[str]) -> None:
        """Encode words that are not remembered yet."""
        words = list(words)
        letters = [w if w.isascii() and w.isprintable() else "".join([self.letters[b] for b in w.encode()]) for w in words]
        guesses = [self.guess(x) for x in letters]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((k for g in guesses for k in g), np.int64, int(sizes.sum()))
        word_of = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        wrong = set(word_of[inside[~self.compatible(flat[inside], flat[inside + 1])]].tolist())
        for k, (word, found) in enumerate(zip(words, guesses)):
            self.words[word] = array("i", self.merge(letters[k]) if k in wrong else found).tobytes()

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens, normalized."""
        if not NOT_LATIN.search(text):
            return WORD.findall(text.lower())
        if self._library is None:
            from tokenizers import Tokenizer
            self._library = Tokenizer.from_str(self.file_text)
            self._bytes = {c: b for b, c in enumerate(self.letters)}
        text = self._library.normalizer.normalize_str(text)
        return [bytes(map(self._bytes.__getitem__, piece)).decode()
                for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Token ids of each text as 32-bit numbers; none for null. Texts are taken in blocks of bounded memory."""
        special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        at = 0
        while at < len(texts):
            block, chars = [], 0
            while at < len(texts) and chars < self.BLOCK:
                parts = special.split(texts[at] or "")
                block.append([[p] if k % 2 else self.split(p) for k, p in enumerate(parts)])
                chars += len(texts[at] or "")
                at += 1
            if len(self.words) > self.LIMIT:  # words learned early are the frequent ones
                self.words = dict(islice(self.words.items(), self.LIMIT // 2))
            self.learn({w for parts in block for words in parts[::2] for w in words if w not in self.words})
            for parts in block:
                yield b"".join([array("i", [self.special[words[0]]]).tobytes() if k % 2
                                else b"".join(map(self.words.__getitem__, words)) for k, words in enumerate(parts)])


def shared_file(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file, by default the one in TOKENIZER_DIR, for all tasks; each Python worker builds its tables once."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"file": file.read()})


def _vocabulary(shared: Broadcast) -> Vocabulary:
    state = shared.value
    if "vocabulary" not in state:
        state["vocabulary"] = Vocabulary(state["file"])
    return state["vocabulary"]


def encode(docs: DataFrame, shared: Broadcast | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` (array<int>) in place of the text.

    Equal to the tokenizers library without special tokens added; their
    strings inside a text are encoded as special tokens. Null texts give an
    empty array. Another column named like ``ids`` is replaced.
    """
    docs = docs if ids == text else docs.drop(ids)
    shared = shared or shared_file(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared)
        for batch in batches:
            found = list(vocabulary.encode(batch[text].to_pylist()))
            ends = np.cumsum([0, *map(len, found)]) // 4
            column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            rest = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rest.columns, column], [*rest.schema.names, ids])

    schema = docs.drop(text).withColumn(ids, F.array().cast("array<int>")).schema
    return docs.mapInArrow(run, schema)


def decoder(shared: Broadcast):
    """A column function from token ids to text: the tokens joined by spaces, special ones included."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = _vocabulary(shared).tokens
        return pa.array((None if x.values is None else " ".join(map(tokens.__getitem__, x.values.to_pylist())) for x in ids),
                        pa.string())

    return decode


def digest(ids: str | Column) -> Column:
    """SHA-256 of the decimal ids joined by spaces."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), " "), 256)
