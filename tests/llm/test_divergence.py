import random
import re
from collections import Counter, defaultdict

import numpy as np

from vidlake.llm import divergence


def by_hand(rows, min_documents, top):
    """The same by plain counting in Python."""
    rows = [(text or "", lang or "", source or "") for text, lang, source in rows]
    found = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t)]
             for t, _, _ in rows]
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for words, (_, lang, source) in zip(found, rows):
        documents[lang].update(set(words))
        counts[lang, source].update(words)
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1000000000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            parts = {"pair": [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode())
                              for o in sources if o != s],
                     "term": [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept
                              if counts[lang, s][t] and p[s][t] > q[t]]}
            for part, items in parts.items():
                for rank, (value, item) in enumerate(sorted(items)[:top if part == "term" else None], 1):
                    out.add((lang, s, part, item.decode(), -value, rank))
    return out


def made_up_rows(seed, n):
    rng = random.Random(seed)
    words = ["the", "The", "THE", "ünder", "Ünder", "a1b", "x", "日本", "日", "naïve", "café", "cafe", "😀", "ab", "abc"]
    rows = [(rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, k=rng.randint(0, 12))), rng.choice(["en", "fr"]),
             rng.choice(["a", "b", "c", "é"])) for _ in range(n)]
    return rows + [(None, None, None), ("the", None, "a"), (None, "xx", "a"), ("the", "xx", "b"), rows[0], rows[0]]


def test_equal_to_counting_by_hand(spark):
    rows = made_up_rows(1, 300)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    got = divergence.source_divergence(docs, 5, 4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(by_hand(rows, 5, 4))
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_a_vocabulary_may_take_several_transducers(spark, monkeypatch):
    rows = made_up_rows(2, 200)
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    monkeypatch.setattr(divergence, "TERMS", 7)
    monkeypatch.setattr(divergence, "CELL", 3)
    assert sorted(map(tuple, divergence.source_divergence(docs, 3, 5).collect())) == sorted(by_hand(rows, 3, 5))


def test_transducer_numbers_sorted_terms_and_nothing_else():
    rng = random.Random(3)
    terms = sorted({bytes(rng.choices(b"abc\xc3", k=rng.randint(1, 6))) for _ in range(900)})
    made = divergence.Transducer.build(terms)
    assert made.numbers(terms).tolist() == list(range(len(terms)))
    others = [w for w in {bytes(rng.choices(b"abcd", k=rng.randint(1, 8))) for _ in range(900)} if w not in set(terms)]
    assert (made.numbers(others) == -1).all()
    # Minimal: no two states accept the same endings.
    assert len(divergence.Transducer.build([b"ax", b"bx", b"cx"]).final) == 3
    assert divergence.Transducer.build([]).numbers([b"a"]).tolist() == [-1]


def test_shares_stay_exact_for_huge_counts():
    counts, total = np.array([0, 10 ** 12, 7 * 10 ** 13]), 71 * 10 ** 12
    assert divergence.shares(counts, total, 5).tolist() == [1 + 10 ** 9 * (c + 2) // (total + 10) for c in counts.tolist()]


def test_long_texts_are_split_between_terms():
    text = ("word " * 500_000 + "end").encode()
    assert Counter(w for block in divergence.split_terms(text) for w in block) == {b"word": 500_000, b"end": 1}
