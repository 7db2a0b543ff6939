"""Language identification: averaged embeddings of hashed subwords with a linear softmax.

A text is the mean of the embeddings of its hashed two-, three- and four-letter
pieces. Embeddings and the linear layer are trained together by stochastic
gradient descent in numpy, on a bounded sample of labelled texts. As the model
is linear in the mean, prediction only averages one score per piece and
language, over whole texts in blocks of bounded memory. A temperature fitted on
texts the training did not see calibrates the probabilities, and the same texts
set the probability below which an answer is better rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vidlake.llm.common import bounded_sample

BUCKETS = 1 << 14
BLOCK = 1 << 20
UNKNOWN = "und"


def pieces(text: str) -> np.ndarray:
    """Bucket of every run of two to four characters that begins with a letter; all else counts as a space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = ((codes >= 97) & (codes <= 122)) | ((codes >= 0xAA) & ((codes < 0x2000) | (codes > 0x303F)))
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32, 32, 32]]).astype(np.uint32)
    starts = np.flatnonzero((codes[:-3] != 32) | (codes[1:-2] != 32))
    mixed, out = codes[starts] * np.uint32(0x9E3779B1), []
    for k in range(1, 4):
        mixed = (mixed ^ codes[starts + k]) * np.uint32(0x85EBCA6B)
        out.append((mixed >> np.uint32(15)) % np.uint32(BUCKETS))
    return np.concatenate(out)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # per bucket and language
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def probabilities(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for k in range(0, len(text), BLOCK):
            found = pieces(text[k:k + BLOCK])
            total, n = total + self.scores[found].sum(axis=0), n + len(found)
        return _softmax((total / max(n, 1) + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def train(rows: list[tuple[str, str]], size: int = 16, epochs: int = 12, rate: float = 0.5,
          precision: float = 0.99, seed: int = 3) -> LanguageModel:
    """Fit a model to (text, language) rows; every fifth row only calibrates."""
    languages = sorted({lang for _, lang in rows})
    target = {lang: k for k, lang in enumerate(languages)}
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    linear, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    fitted = []
    for k, (text, lang) in enumerate(rows):
        if k % 5:
            found, counts = np.unique(pieces(text), return_counts=True)
            if len(found):
                fitted.append((found, (counts / counts.sum()).astype(np.float32), target[lang]))
    steps, total = 0, max(1, epochs * len(fitted))
    for _ in range(epochs):
        for k in rng.permutation(len(fitted)):
            found, share, wanted = fitted[k]
            mean = share @ embeddings[found]
            error = _softmax(mean @ linear + bias).astype(np.float32)
            error[wanted] -= 1
            now = rate * (1 - steps / total)
            back = linear @ error
            linear -= now * np.outer(mean, error)
            bias -= 0.1 * now * error
            embeddings[found] -= 10 * now * np.outer(share, back)
            steps += 1
    model = LanguageModel(languages, embeddings @ linear, bias)
    return _calibrated(model, [(t, target[lang]) for t, lang in rows[::5]], precision)


def _calibrated(model: LanguageModel, rows: list[tuple[str, int]], precision: float) -> LanguageModel:
    """Set the temperature of least log loss, and the least probability at which answers are right often enough."""
    raw = np.array([np.log(np.maximum(model.probabilities(t), 1e-12)) for t, _ in rows])
    wanted = np.array([k for _, k in rows])
    if not len(rows):
        return model

    def scaled(temperature: float) -> np.ndarray:
        e = np.exp((raw - raw.max(axis=1, keepdims=True)) / temperature)
        return e / e.sum(axis=1, keepdims=True)

    def loss(temperature: float) -> float:
        return -np.log(np.maximum(scaled(temperature)[np.arange(len(wanted)), wanted], 1e-12)).mean()

    model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    odds = scaled(model.temperature)
    order = np.argsort(-odds.max(axis=1))
    right = np.cumsum(odds.argmax(axis=1)[order] == wanted[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= precision)
    model.least = float(odds.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0
    return model


def learn(labelled: DataFrame, max_documents: int = 4000, max_chars: int = 20_000) -> LanguageModel:
    """Train on about ``max_documents`` of the rows (doc_id, text, lang) with texts of up to ``max_chars``.

    The bounds hold for training only. Rows without text or lang are left out.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.length("text").between(1, max_chars))
    rows = bounded_sample(usable, max_documents).select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text"]))
    return train([(r["text"], r["lang"]) for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score (its calibrated probability) and accepted in place of ``text``.

    ``accepted`` is false where the probability is too low to rely on. A text
    that is null or has no letter is ``und`` with score 0, as is every text if
    there was nothing to learn from. Repeated rows are judged alike; other
    columns named like a result are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                if not model.languages or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                odds = model.probabilities(text)
                names.append(model.languages[int(odds.argmax())])
                scores.append(float(odds.max()))
            rest = batch.drop_columns(["text"])
            accepted = [n != UNKNOWN and s >= model.least for n, s in zip(names, scores)]
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                [*rest.schema.names, "lang_pred", "score", "accepted"])

    schema = (docs.drop("text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "accepted": F.lit(True)})).schema
    return docs.mapInArrow(run, schema)
