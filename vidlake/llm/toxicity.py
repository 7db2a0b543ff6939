"""Toxicity: a weighted lexicon matched by Aho-Corasick, normalised by length.

Texts are folded first: lower case, without accents, look-alike letters and
digits replaced by the letters they stand for, everything else a space. The
lexicon is learned from labelled documents: word beginnings that occur much
more often in toxic ones, each as long as its occurrences allow. Phrases around
an entry that occur only in clean documents are exceptions and cancel it. A
logistic curve over the weight found, absolute and per word, gives the score.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice, takewhile
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vidlake.llm.common import bounded_sample, saved

# Cyrillic and Greek letters that look like Latin ones, and digits and signs used for letters.
LOOK_ALIKE = dict(zip("абсԁеһіјκӏмոорԛгѕтυνхуαεικορτωχ0134578@", "abcdehijklmnopqrstuvxyaeikoptwxoieastba"))
LEAST_LETTERS, MOST_LETTERS = 4, 9


def _fold_table() -> dict[int, str]:
    table = {c: " " for c in range(128) if not chr(c).isalnum()}
    for c in [*range(0xC0, 0x250), *range(0xFF21, 0xFF5B)]:
        base = unicodedata.normalize("NFKD", chr(c))[0].lower()
        if base.isascii():
            table[c] = base if base.isalpha() else " "
    return table | {ord(c): to for c, to in LOOK_ALIKE.items()}


FOLD = _fold_table()


def fold(text: str | None) -> str:
    return f" {(text or '').lower().translate(FOLD)} "


@dataclass
class Lexicon:
    """Weights of entries (a leading space marks a word's start, a trailing one its end) and the score's curve."""

    weights: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = (-4.0, 0.0, 0.0)

    def matcher(self):
        import ahocorasick
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, weight)
        if self.weights:
            found.make_automaton()
        return found

    def measures(self, text: str | None, matcher) -> tuple[float, float]:
        """Matched weight, and matched weight per hundred words, both on a log scale."""
        folded = fold(text)
        total = max(0.0, sum(w for _, w in matcher.iter(folded))) if self.weights else 0.0
        return np.log1p(total), np.log1p(100 * total / max(1, len(folded.split())))

    def score(self, text: str | None, matcher) -> float:
        a, b, c = self.curve
        x, y = self.measures(text, matcher)
        return float(1 / (1 + np.exp(-(a + b * x + c * y))))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of each batch a word or word beginning occurs."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            found = {w for w in fold(text).split() if len(w) >= LEAST_LETTERS}
            counts[toxic].update({f" {w} " for w in found} | {
                f" {w[:k]}" for w in found for k in range(LEAST_LETTERS, min(len(w), MOST_LETTERS) + 1)})
        for toxic, counter in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counter), pa.string()), pa.array([toxic] * len(counter), pa.int32()),
                 pa.array(list(counter.values()), pa.int64())], ["entry", "toxic", "n"])


def _phrases(entries: dict[str, float]):
    """How often each two-word phrase around an entry occurs in toxic and clean documents."""
    lexicon = Lexicon(entries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found = fold(text).split()
                for k, word in enumerate(found):
                    weight = sum(w for _, w in matcher.iter(f" {word} "))
                    if weight:
                        for pair in (found[max(0, k - 1):k + 1], found[k:k + 2]):
                            if len(pair) == 2:
                                counts[f" {pair[0]} {pair[1]} ", toxic, weight] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([c[k] for c in counts], t) for k, t in enumerate((pa.string(), pa.int32(), pa.float64()))]
                + [pa.array(list(counts.values()), pa.int64())], ["entry", "toxic", "weight", "n"])
    return run


def learn(docs: DataFrame, marks: DataFrame, max_documents: int = 20_000, max_chars: int = 50_000, max_entries: int = 5000,
          least_weight: float = 3.0) -> Lexicon:
    """Learn a lexicon from about ``max_documents`` of the ``marks`` (doc_id, toxic 0 or 1) and their texts in ``docs``.

    That bound, and leaving out texts of over ``max_chars``, hold for learning
    only; the sampled marks are few enough to broadcast. Two thirds of the rows give the
    entries, the rest the curve. Without toxic rows the lexicon is empty.
    """
    sample = bounded_sample(marks.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), max_documents)
    rows = (docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(F.broadcast(sample), "doc_id")
            .select("text", F.col("toxic").cast("int").alias("toxic"), F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("part")))
    rows = saved(rows, "labelled-texts")
    first, second = rows.where("part > 0").select("text", "toxic"), rows.where("part = 0").select("text", "toxic")
    documents = {r["toxic"]: r["count"] for r in first.groupBy("toxic").count().collect()}
    toxic, clean = documents.get(1, 0), documents.get(0, 0)
    if not toxic:
        return Lexicon()
    counted = (first.mapInArrow(_beginnings, "entry string, toxic int, n long").groupBy("entry")
               .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                    F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
               .withColumn("weight", F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1)))
               .where((F.col("bad") >= max(3, toxic // 500)) & (F.col("weight") >= least_weight))
               .orderBy(F.desc("bad"), "entry").limit(20 * max_entries).collect())
    entries = _stems({r["entry"]: (r["bad"], r["weight"]) for r in counted}, max_entries)
    benign = (first.mapInArrow(_phrases(entries), "entry string, toxic int, weight double, n long")
              .groupBy("entry", "weight").agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum("n").alias("all"))
              .where("bad = 0 and all >= 3").orderBy(F.desc("all"), "entry").limit(max_entries).collect())
    lexicon = Lexicon(entries | {r["entry"]: -r["weight"] for r in benign})
    return _with_curve(lexicon, second)


def _stems(found: dict[str, tuple[int, float]], most: int) -> dict[str, float]:
    """One entry per family of word beginnings: the longest that keeps nine tenths of the family's documents."""
    entries: dict[str, float] = {}
    covered: set[str] = set()
    names = sorted(found)
    for entry in sorted(found, key=lambda e: (len(e.strip()), e)):
        if any(entry[:k] in covered for k in range(LEAST_LETTERS + 1, len(entry))):
            continue
        covered.add(entry.rstrip())
        # In sorted order a family is one run, so all families together are read about once.
        relatives = takewhile(lambda e: e.startswith(entry), islice(names, bisect_left(names, entry), None))
        family = [e for e in relatives if found[e][0] >= 0.9 * found[entry][0]]
        best = max(family, key=lambda e: (len(e), e))
        entries[best] = found[best][1]
    return dict(sorted(entries.items(), key=lambda x: (-found[x[0]][0], x[0]))[:most])


def _with_curve(lexicon: Lexicon, rows: DataFrame) -> Lexicon:
    """Fit the logistic curve to documents that gave no entries, by Newton's method with a small ridge."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            found = np.array([lexicon.measures(t, matcher) for t in batch["text"].to_pylist()]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), batch["toxic"]], ["x", "y", "toxic"])

    found = np.array(rows.mapInArrow(measure, "x double, y double, toxic int").collect(), float).reshape(-1, 3)
    if not len(found):
        return lexicon
    found = found[np.lexsort(found.T)]
    x, wanted = np.column_stack([np.ones(len(found)), found[:, :2]]), found[:, 2]
    curve = _logistic(x, wanted)
    while (curve[1:] < 0).any():  # more weight never makes a text less toxic
        x[:, 1:] *= curve[1:] > 0
        curve = _logistic(x, wanted)
    lexicon.curve = tuple(curve.tolist())
    return lexicon


def _logistic(x: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    curve = np.zeros(x.shape[1])
    for _ in range(50):
        odds = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (wanted - odds) - 0.01 * curve
        curve += np.linalg.solve(x.T @ (x * (odds * (1 - odds))[:, None]) + 0.01 * np.eye(len(curve)), slope)
    return np.where(np.abs(curve) < 1e-9, 0.0, curve)


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with score (0 to 1, higher is more likely toxic) in place of ``text``; null counts as empty.

    Every row is scored by its text alone, repeated ones alike. Another column
    named score is replaced.
    """
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            scores = pa.array([lexicon.score(t.as_py(), matcher) for t in batch["text"]], pa.float64())
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, scores], [*rest.schema.names, "score"])

    return docs.mapInArrow(run, docs.drop("text").withColumn("score", F.lit(0.0)).schema)
