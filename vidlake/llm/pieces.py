"""SentencePiece encoding that knows where every piece came from.

A text is first normalized: the model's compiled character map replaces the
longest prefix it knows, again and again, and each normalized character keeps
the byte offset of the source it was made from. The pieces of the normalized
text are then projected through these offsets back to the original bytes.

Pieces never reach across the start of a white-space run, so a text is encoded
word by word and frequent words are remembered. The model file is read on the
driver and broadcast (its size does not depend on the data). It must be a BPE
model with byte fallback.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

FILE = "piece_bpe_32k.model"
SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Undecodable bytes become one replacement character each.
codecs.register_error("byte-by-byte", lambda error: ("�", error.start + 1))


class CharacterMap:
    """A compiled character map: a double-array trie of byte prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = array("I", compiled[4:4 + size])
        self.replacements = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[int, str] | None:
        """Length and replacement of the longest known prefix of ``source[at:]``."""
        units, found, end = self.units, None, at
        node = self._children(units[0])
        while end < len(source):
            node ^= source[end]
            unit = units[node]
            if unit & 0x800000FF != source[end]:
                break
            end += 1
            node ^= self._children(unit)
            if unit >> 8 & 1:  # a prefix ends here; its value lies in the first child
                found = end - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self.replacements[start:self.replacements.index(0, start)].decode()

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)


class Normalizer:
    """Text to normalized text and the source byte offset of each of its characters."""

    def __init__(self, compiled: bytes = b"", dummy_prefix: bool = True, squeeze: bool = False):
        self.map = CharacterMap(compiled) if compiled else None
        self.dummy_prefix, self.squeeze = dummy_prefix, squeeze

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The offsets have one more entry than the text: the end of the last character's source."""
        if not text:
            return "", np.zeros(1, np.int64)
        if self.map is None:
            ends = np.cumsum(_widths(text))
            starts = np.concatenate([[0], ends])
        else:
            text, starts = self._replaced(text.encode())
        if self.squeeze:
            text, starts = _squeezed(text, starts)
        if not text:
            return "", np.zeros(1, np.int64)
        if self.dummy_prefix:
            text, starts = " " + text, np.concatenate([starts[:1], starts])
        text = text.replace(" ", SPACE)
        if self.squeeze:
            text = text.rstrip(SPACE)
        return text, starts[:len(text) + 1]

    def _replaced(self, source: bytes) -> tuple[str, np.ndarray]:
        out, starts, at = [], array("q"), 0
        while at < len(source):
            found = self.map.longest(source, at)
            if found is None:
                first = source[at]
                width = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                found = width, source[at:at + width].decode()
            out.append(found[1])
            starts.extend([at] * len(found[1]))
            at += found[0]
        starts.append(at)
        return "".join(out), np.array(starts, np.int64)


def _widths(text: str) -> np.ndarray:
    """UTF-8 length of every character."""
    if text.isascii():
        return np.ones(len(text), np.int64)
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)


def _squeezed(text: str, starts: np.ndarray) -> tuple[str, np.ndarray]:
    """Without leading spaces and with one space for each run of them."""
    space = np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32
    kept = np.flatnonzero(~space | ~np.concatenate([[True], space[:-1]]))
    return "".join(map(text.__getitem__, kept.tolist())), np.append(starts[kept], starts[-1])


class Pieces:
    """The tables of one model and a bounded memory of encoded words."""

    LIMIT = 400_000
    BLOCK = 1 << 20  # characters split into words at a time

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        kinds = {p.type for p in spec.pieces}
        inner_space = any(SPACE in p.piece.lstrip(SPACE) for p in spec.pieces)
        if spec.trainer_spec.model_type != 2 or BYTE not in kinds or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE} or inner_space:
            raise ValueError("not a BPE model with byte fallback whose pieces hold white space only in front")
        rules = spec.normalizer_spec
        self.normalize = Normalizer(rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces)
        self.dummy_prefix = rules.add_dummy_prefix
        self.begin, self.end = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id
        self.ids = {p.piece: k for k, p in enumerate(spec.pieces) if p.type == NORMAL}
        # Merges go by score; equal scores are one rank, taken from the left.
        ranks = {s: k for k, s in enumerate(sorted({p.score for p in spec.pieces}, reverse=True))}
        self.ranks = {p.piece: ranks[p.score] for p in spec.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): k for k, p in enumerate(spec.pieces) if p.type == BYTE}
        byte_of = {k: bytes([b]) for b, k in self.bytes.items()}
        unknown = spec.trainer_spec.unk_surface.encode()
        self.surfaces = [byte_of[k] if p.type == BYTE else b"" if p.type == CONTROL else unknown if p.type == UNKNOWN
                         else p.piece.replace(SPACE, " ").encode() for k, p in enumerate(spec.pieces)]
        self.spaced = [p.type == NORMAL and p.piece.startswith(SPACE) for p in spec.pieces]
        self.controls = {k for k, p in enumerate(spec.pieces) if p.type == CONTROL}
        self.words: dict[str, tuple[bytes, bytes]] = {}  # ids, characters of each piece; both as 32-bit numbers

    def merged(self, word: str) -> list[str]:
        """A word cut into pieces: the best-scored neighbours are joined first, the leftmost on ties."""
        parts = list(word)
        if len(parts) > 100:
            return self._merged_long(parts)
        rank, never = self.ranks.get, len(self.ranks)
        pairs = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) < never:
            k = pairs.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            if k:
                pairs[k - 1] = rank(parts[k - 1] + parts[k], never)
            if k < len(pairs):
                pairs[k] = rank(parts[k] + parts[k + 1], never)
        return parts

    def _merged_long(self, parts: list[str]) -> list[str]:
        """The same with a queue, whose time grows in proportion for words of any length."""
        rank, n = self.ranks.get, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, k, a + b) for k, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank(a + b)) is not None]
        heapify(queue)
        while queue:
            _, k, joined = heappop(queue)
            gone = after[k]
            if not parts[k] or gone >= n or parts[k] + parts[gone] != joined:
                continue
            parts[k], parts[gone], after[k] = joined, "", after[gone]
            if after[k] < n:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < n and (r := rank(parts[left] + parts[after[left]])) is not None:
                    heappush(queue, (r, left, parts[left] + parts[after[left]]))
        return [p for p in parts if p]

    def learn(self, word: str) -> tuple[bytes, bytes]:
        """Ids and sizes of a word's pieces; a character without a piece gives its bytes, the last of which spans it."""
        parts = self.merged(word)
        ids, sizes = [*map(self.ids.get, parts)], [*map(len, parts)]
        if None in ids:
            ids, sizes = [], []
            for part in parts:
                raw = part.encode()
                known = self.ids.get(part)
                ids += [self.bytes[b] for b in raw] if known is None else [known]
                sizes += [0] * (len(raw) - 1) + [1] if known is None else [len(part)]
        found = array("i", ids).tobytes(), array("i", sizes).tobytes()
        if len(word) < 200:
            if len(self.words) >= self.LIMIT:  # words learned early are the frequent ones
                self.words = dict(islice(self.words.items(), self.LIMIT // 2))
            self.words[word] = found
        return found

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids with begin and end, and where each piece ends in the text's UTF-8 bytes."""
        text, starts = self.normalize(text or "")
        found, at = [], 0
        while at < len(text):
            cut = _WORD_START.search(text, at + self.BLOCK)
            end = cut.start() + 1 if cut else len(text)
            known = self.words
            found += [known.get(w) or self.learn(w) for w in _WORD.findall(text, at, end)]
            at = end
        ids = np.frombuffer(b"".join([x for x, _ in found]), np.int32)
        ends = starts[np.cumsum(np.frombuffer(b"".join([x for _, x in found]), np.int32), dtype=np.int64)]
        return np.concatenate([[self.begin], ids, [self.end]]), np.concatenate([[0], ends, starts[-1:]])

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces; the space put before the first one is taken off again."""
        out = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "byte-by-byte")
        first = next((k for k in ids if k not in self.controls), None)
        return out[1:] if self.dummy_prefix and first is not None and self.spaced[first] else out


# A word is a run of space marks and all that follows up to the next one.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_WORD_START = re.compile(f"[^{SPACE}]{SPACE}")


def shared_model(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The model file, by default the one in TOKENIZER_DIR, for all tasks; each Python worker builds its tables once."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], FILE), "rb") as file:
        return spark.sparkContext.broadcast({"file": file.read()})


def _pieces(shared: Broadcast) -> Pieces:
    state = shared.value
    if "pieces" not in state:
        state["pieces"] = Pieces(state["file"])
    return state["pieces"]


def encode(docs: DataFrame, shared: Broadcast | None = None, text: str = "text",
           ids: str = "ids", ends: str = "piece_ends") -> DataFrame:
    """``docs`` with the piece ids of ``text`` and the byte offset where each piece ends, in place of the text.

    The ids (array<int>) equal the library's with begin and end ids. A piece
    covers the original UTF-8 bytes from the end of the piece before it to its
    own end; begin and end ids, and all but the last byte piece of a
    character, cover none. A null or empty text has only the begin and end ids.
    Repeated rows stay. Other columns are kept; one named like ``ids`` or
    ``ends`` is refused.
    """
    shared = shared or shared_model(docs.sparkSession)
    if clash := {ids, ends} & set(docs.columns) - {text}:
        raise ValueError(f"columns already there: {sorted(clash)}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared)
        for batch in batches:
            rows, rest, at = batch[text], batch.drop_columns([text]), 0
            while at < len(rows):  # answers of bounded size, however long the texts are
                found, size, start = [], 0, at
                while at < len(rows) and size < pieces.BLOCK:
                    found.append(pieces.encode(rows[at].as_py()))
                    size += len(found[-1][0])
                    at += 1
                bounds = pa.array(np.cumsum([0, *(len(x) for x, _ in found)]), pa.int32())
                columns = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x).astype(kind)))
                           for x, kind in zip(zip(*found), (np.int32, np.int64))]
                part = rest.slice(start, at - start)
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, ids, ends])

    kept = docs.drop(text)
    schema = kept.withColumns({ids: F.array().cast("array<int>"), ends: F.array().cast("array<bigint>")}).schema
    return docs.mapInArrow(run, schema)


def decoder(shared: Broadcast):
    """A column function from piece ids to text; null for null."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        pieces = _pieces(shared)
        return pa.array((None if x.values is None else pieces.decode(x.values.to_numpy().tolist()) for x in ids), pa.string())

    return decode


@F.arrow_udf(T.StringType())
def digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of the ids as little-endian 32-bit numbers."""
    return pa.array([None if x.values is None else hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest()
                     for x in ids], pa.string())
