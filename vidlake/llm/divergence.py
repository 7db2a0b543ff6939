"""How the sources of each language differ in the words they use.

The terms that enough documents of a language hold are kept, sorted and
numbered. A minimal acyclic transducer, built from the sorted terms, maps each
to its number, its place in lexicographic order; all texts are then streamed
through it and counted by number. A transducer holds at most ``TERMS`` terms;
a larger vocabulary takes several, and the texts pass once for each.

The shares of all terms, for two sources or for a source and its language, are
compared in exact integers. Ties between terms go by their numbers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from vidlake.llm.common import saved

# Letters A-Z and all that is not ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
GAP = re.compile(rb"[^a-z\x80-\xff]")

TERMS = 1_000_000     # terms of one transducer
CELL = 1024           # terms compared at a time
SCALE = 1_000_000_000
DISTINCT = 500_000    # different terms that a task counts before it hands them on
BLOCK = 1 << 20       # bytes of a text split at a time


def split_terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, A-Z lower-cased, in blocks of bounded size."""
    text, at = (text or b"").lower(), 0
    while at < len(text):
        gap = GAP.search(text, at + BLOCK)
        end = gap.start() if gap else len(text)
        yield TERM.findall(text, at, end)
        at = end


def tallies(batches: Iterable[pa.RecordBatch], keys: list[str], once: bool) -> Iterator[dict[tuple, Counter]]:
    """Terms counted by the values of ``keys``: all occurrences, or one for each text that holds them."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    size = 0
    for batch in batches:
        groups = zip(*[batch[k].to_pylist() for k in keys])
        for group, text in zip(groups, batch["text"].cast(pa.binary())):
            own = counts[group]
            size -= len(own)
            blocks = split_terms(text.as_py())
            if once:
                own.update(set().union(*blocks))
            else:
                for block in blocks:
                    own.update(block)
            size += len(own)
            if size > DISTINCT:
                yield counts
                counts, size = defaultdict(Counter), 0
    yield counts


class Transducer:
    """Maps sorted terms to 0, 1, 2 and so on: a minimal acyclic automaton whose edges carry numbers that add up.

    ``keys`` are the edges as state * 256 + byte in ascending order, with their
    ``targets`` and the number of terms that sort before each edge (``adds``).
    ``final`` marks the states in which a term ends. The last state is the root.
    """

    def __init__(self, keys: np.ndarray, targets: np.ndarray, adds: np.ndarray, final: np.ndarray):
        self.keys, self.targets, self.adds, self.final = keys, targets, adds, final

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From terms in ascending order, each once: states behind the current term are final and shared if equal."""
        states: dict[tuple, int] = {}
        sizes: list[int] = []  # terms that can still be read from a state
        path: list[list] = [[False]]  # states of the current term: whether one ends there, then (byte, target) pairs
        previous = b""

        def close(depth: int) -> None:
            while len(path) > depth:
                state = tuple(path.pop())
                if (number := states.get(state)) is None:
                    number = states[state] = len(sizes)
                    sizes.append(state[0] + sum(sizes[target] for _, target in state[1:]))
                if path:
                    path[-1].append((previous[len(path) - 1], number))

        for term in terms:
            shared = next((k for k, (a, b) in enumerate(zip(previous, term)) if a != b), min(len(previous), len(term)))
            close(shared + 1)
            path.extend([False] for _ in range(len(term) - shared))
            path[-1][0] = True
            previous = term
        close(0)
        keys, targets, adds = [], [], []
        for number, (ends, *edges) in enumerate(states):
            before = int(ends)
            for byte, target in edges:
                keys.append(number << 8 | byte)
                targets.append(target)
                adds.append(before)
                before += sizes[target]
        return cls(np.array(keys, np.int64), np.array(targets, np.int32), np.array(adds, np.int32),
                   np.array([state[0] for state in states], bool))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of every word, -1 for words that are no term. All words take their next step together."""
        found = np.full(len(words), -1, np.int64)
        if not words or not len(self.keys):
            return found
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        at = np.concatenate([[0], ends[:-1]])
        state = np.full(len(words), len(self.final) - 1, np.int64)
        total = np.zeros(len(words), np.int64)
        live = np.arange(len(words))
        while len(live):
            key = state[live] << 8 | data[at[live]]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            live, edge = live[known], edge[known]
            state[live] = self.targets[edge]
            total[live] += self.adds[edge]
            at[live] += 1
            done = at[live] == ends[live]
            whole = live[done]
            found[whole] = np.where(self.final[state[whole]], total[whole], -1)
            live = live[~done]
        return found


def kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """(lang, term, number): terms in at least ``min_documents`` documents of a language, numbered in (lang, term) order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in tallies(batches, ["lang"], once=True):
            for (lang,), own in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(own), pa.string()), pa.array(own, pa.binary()).cast(pa.string()),
                     pa.array(own.values(), pa.int64())], ["lang", "term", "documents"])

    found = (docs.select("lang", "text").mapInArrow(count, "lang string, term string, documents long")
             .groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents))
    ordered = saved(saved(found.select("lang", "term"), "kept-terms")
                    .repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
                    .select("lang", "term", F.spark_partition_id().alias("part"),
                            F.monotonically_increasing_id().alias("place")), "sorted-terms")
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    parts = (ordered.groupBy("part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
             .select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return ordered.join(parts, "part").select("lang", "term", (F.col("place") + F.col("shift")).alias("number"))


def transducers(terms: DataFrame) -> DataFrame:
    """One row for each language and run of ``TERMS`` numbers: the transducer's tables and its first term's number."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("number")
        made = Transducer.build(t.encode() for t in group["term"])
        return pd.DataFrame({"run": group["run"].iloc[:1], "lang": group["lang"].iloc[:1], "first": group["number"].iloc[:1],
                             "keys": [made.keys.tobytes()], "targets": [made.targets.tobytes()],
                             "adds": [made.adds.tobytes()], "final": [made.final.tobytes()]})

    return (terms.withColumn("run", F.floor(F.col("number") / TERMS)).groupBy("run", "lang")
            .applyInPandas(build, "run long, lang string, first long, keys binary, targets binary, adds binary, final binary"))


def recount(docs: DataFrame, tables: DataFrame) -> Iterator[DataFrame]:
    """(lang, source, number, n) of the texts, for one run of term numbers after another."""
    spark = docs.sparkSession
    runs = tables.agg(F.max("run")).first()[0]
    for run in range(0 if runs is None else runs + 1):
        # At most TERMS terms: some ten megabytes.
        shared = spark.sparkContext.broadcast(
            {r["lang"]: (r["first"], *map(bytes, (r["keys"], r["targets"], r["adds"], r["final"])))
             for r in tables.where(F.col("run") == run).collect()})
        yield docs.mapInArrow(_counter(shared), "lang string, source string, number long, n long")


def _counter(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = {lang: (first, Transducer(np.frombuffer(keys, np.int64), np.frombuffer(targets, np.int32),
                                         np.frombuffer(adds, np.int32), np.frombuffer(final, bool)))
                for lang, (first, keys, targets, adds, final) in shared.value.items()}
        for counts in tallies(batches, ["lang", "source"], once=False):
            for (lang, source), own in counts.items():
                if lang in made:
                    first, transducer = made[lang]
                    numbers = transducer.numbers(list(own))
                    known = numbers >= 0
                    n = np.fromiter(own.values(), np.int64, len(own))[known]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                         pa.array(numbers[known] + first), pa.array(n)], ["lang", "source", "number", "n"])

    return count


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), exactly: three digits at a time, so that nothing overflows."""
    rest, whole, result = counts + 2, total + 2 * terms, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        result = result * 1000 + digits
    return result + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference over sum, rounded down."""
    return (p - q) ** 2 // (p + q)


def _compare(top: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares the sources of a language over the terms of one cell: sums for every two of them, and each one's top terms."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group[group["number"].isna()]
        found = group[group["number"].notna()]
        sources = sizes["source"].to_numpy()
        numbers, column = np.unique(found["number"].to_numpy(np.int64), return_inverse=True)
        counts = np.zeros((len(sources), len(numbers)), np.int64)
        counts[pd.Index(sources).get_indexer(found["source"]), column] = found["n"]
        totals, terms = sizes["n"].to_numpy(np.int64), int(sizes["terms"].iloc[0])
        out = []
        if len(numbers):
            own, all_sources = shares(counts, totals[:, None], terms), shares(counts.sum(0), totals.sum(), terms)
            values = np.where((counts > 0) & (own > all_sources), gap(own, all_sources), -1)
            for k, source in enumerate(sources):
                best = np.lexsort((numbers, -values[k]))[:top]
                out += [(source, None, numbers[j], values[k, j]) for j in best if values[k, j] >= 0]
        for k, source in enumerate(sources[:-1]):
            sums = gap(own[k], own[k + 1:]).sum(1) if len(numbers) else np.zeros(len(sources) - k - 1, np.int64)
            out += [(source, other, None, value) for other, value in zip(sources[k + 1:], sums)]
        made = pd.DataFrame(out, columns=["source", "other", "number", "value"]).astype({"number": "Int64", "value": "int64"})
        made.insert(0, "lang", group["lang"].iloc[0])
        return made

    return compare


def source_divergence(docs: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """For each (lang, source): how far each other source of the language is, and the terms it favours.

    ``docs`` has text, lang and source; nulls count as empty strings, other
    columns are ignored and repeated rows count each time. A language keeps the
    terms in at least ``min_documents`` of its documents. Rows of part
    ``pair`` give the divergence to each other source summed over all kept
    terms (0 if there are none), rows of part ``term`` the ``top`` terms that
    are more frequent in the source than in the language, each with its share
    of the divergence. ``rank`` goes by value, then item. No documents give no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = saved(kept_terms(docs, min_documents), "terms")
    counted = None
    for part in recount(docs, saved(transducers(terms), "transducers")):
        part = saved(part.groupBy("lang", "source", "number").agg(F.sum("n").alias("n")), "term-counts")
        counted = part if counted is None else counted.unionByName(part)
    groups = docs.groupBy("lang", "source").count().select("lang", "source")
    per_lang = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    cells = terms.select("lang", F.floor(F.col("number") / CELL).alias("cell")).distinct()
    sized = groups.withColumn("n", F.lit(0).cast("long"))
    if counted is not None:
        sized = sized.unionByName(counted.select("lang", "source", "n"))
    sized = saved(sized.groupBy("lang", "source").agg(F.sum("n").alias("n")).join(per_lang, "lang", "left").fillna(0, ["terms"]),
                  "source-sizes")
    # Every cell gets the sizes of all sources of its language; a cell of its own serves languages without terms.
    cells = cells.unionByName(sized.select("lang", F.lit(-1).cast("long").alias("cell")).distinct())
    rows = sized.join(cells, "lang").select("lang", "cell", "source", F.lit(None).cast("long").alias("number"), "n", "terms")
    if counted is not None:
        rows = rows.unionByName(counted.select("lang", F.floor(F.col("number") / CELL).alias("cell"), "source", "number", "n",
                                               F.lit(None).cast("long").alias("terms")))
    compared = saved(rows.groupBy("lang", "cell").applyInPandas(
        _compare(top), "lang string, source string, other string, number long, value long"), "compared-sources")

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "number")
    favoured = (compared.where("number is not null").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
                .join(terms.select("number", "term"), "number")
                .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))
    sums = compared.where("number is null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    both = sums.unionByName(sums.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    far = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other")
    pairs = both.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value",
                        F.row_number().over(far).alias("rank"))
    return pairs.unionByName(favoured)
