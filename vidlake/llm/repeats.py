"""Passages of 50 words or more that occur more than once, found with a sparse suffix array.

Only suffixes that start at minimisers are kept: of every ``WINDOW``
consecutive runs of ``GRAM`` words the one with the smallest hash, chosen by
content alone, so equal passages are cut at equal places. A passage of
``PASSAGE`` words has such a start at least ``HEAD`` words before its end.
Sorted by the hash of their first ``HEAD`` words, suffixes of a repeated
passage are neighbours; around each one that equals a neighbour the match is
then extended left and right, by comparing all 50-word stretches that contain
its head. Sorting deals rows out by (hash, document, position), so a passage
that a third of all documents share is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from vidlake.llm.common import WordHashes, run_hashes, saved, text_hashes, unused_name

PASSAGE = 50
GRAM = 8
WINDOW = 30
HEAD = PASSAGE - WINDOW + 1
WORD = regex.compile(rb"[^ \t-\r]+")


def minimisers(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smallest run hash of each window, the rightmost one on ties."""
    grams = run_hashes(hashes, GRAM)
    if len(grams) < WINDOW:
        return np.zeros(0, np.int64)
    best = np.arange(len(grams))
    reach = 1
    while reach < WINDOW:
        step = min(reach, WINDOW - reach)
        left, right = best[:-step], best[step:]
        best = np.where(grams[right] <= grams[left], right, left)
        reach += step
    return np.unique(best)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = WordHashes()
    for batch in batches:
        heads, ids, places = [], [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            hashes = text_hashes(text.as_py(), table)
            at = minimisers(hashes)
            at = at[at <= len(hashes) - HEAD]
            heads.append(run_hashes(hashes, HEAD)[at])
            ids.append(np.full(len(at), doc_id))
            places.append(at)
        if heads:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(heads).view(np.int64)), pa.array(np.concatenate(ids), pa.int64()),
                 pa.array(np.concatenate(places), pa.int32())], ["head", "doc_id", "at"])


def _equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes those whose head equals the one before or after.

    The first and last suffix of a partition (and of a batch) are kept in any
    case, as their other neighbour is not in sight; the extension decides.
    """
    for batch in batches:
        head = batch["head"].to_numpy()
        same = np.concatenate([[True], head[1:] == head[:-1], [True]])
        yield batch.select(["doc_id", "at"]).filter(pa.array(same[1:] | same[:-1]))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches of PASSAGE words that contain the head of a marked suffix."""
    table = WordHashes()
    back = np.arange(PASSAGE - HEAD + 1)
    for batch in batches:
        keys, ids, places = [], [], []
        for doc_id, text, marks in zip(batch["doc_id"].to_pylist(), batch["text"], batch["marks"]):
            hashes = run_hashes(text_hashes(text.as_py(), table), PASSAGE)
            starts = np.unique(marks.values.to_numpy()[:, None] - back)
            starts = starts[(starts >= 0) & (starts < len(hashes))]
            keys.append(hashes[starts])
            ids.append(np.full(len(starts), doc_id))
            places.append(starts)
        if keys:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids), pa.int64()),
                 pa.array(np.concatenate(places), pa.int32())], ["stretch", "doc_id", "at"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping stretches of a document into passages."""
    for batch in batches:
        ids, starts, ends, firsts, kept = [], [], [], [], []
        for doc_id, found in zip(batch["doc_id"].to_pylist(), batch["found"]):
            at, first, is_first = (found.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            order = np.argsort(at, kind="stable")
            at, first, is_first = at[order], first[order], is_first[order]
            # A passage goes on while the next stretch overlaps it and is just as much (or as little) the first copy.
            cut = np.flatnonzero((np.diff(at) > PASSAGE) | (is_first[1:] != is_first[:-1])) + 1
            lo, hi = np.concatenate([[0], cut]), np.concatenate([cut, [len(at)]]) - 1
            ids += [doc_id] * len(lo)
            starts.append(at[lo])
            ends.append(at[hi] + PASSAGE)
            firsts.append(first[lo])
            kept.append(is_first[lo])
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.concatenate(starts), pa.int32()),
                 pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(firsts), pa.int64()),
                 pa.array(np.concatenate(kept), pa.bool_())],
                ["doc_id", "first_word", "end_word", "first_doc_id", "is_first"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every passage of 50 words or more that occurs again in another document or in the same one.

    ``docs`` has doc_id and text. Returns doc_id, first_word and end_word (word
    positions, the end excluded), first_doc_id (the document of its first copy
    in (doc_id, position) order) and is_first. Passages are compared word by
    word, whatever the white space and the case of A-Z. Texts shorter than 50
    words, null texts and rows without doc_id have no rows; rows repeated with
    the same doc_id and text count once.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    suffixes = saved(docs.mapInArrow(_suffixes, "head long, doc_id long, at int"), "suffixes")
    ordered = suffixes.repartitionByRange("head", "doc_id", "at").sortWithinPartitions("head", "doc_id", "at")
    marked = (ordered.mapInArrow(_equal_neighbours, "doc_id long, at int")
              .groupBy("doc_id").agg(F.collect_set("at").alias("marks")))
    stretches = saved(docs.join(marked, "doc_id").select("doc_id", "text", "marks")
                      .mapInArrow(_stretches, "stretch long, doc_id long, at int"), "stretches")
    firsts = (stretches.groupBy("stretch")
              .agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max(F.struct("doc_id", "at")).alias("last"))
              .where("first != last").drop("last"))
    repeated = (stretches.join(firsts, "stretch")
                .select("doc_id", "at", F.col("first.doc_id").alias("first_doc_id"),
                        ((F.col("doc_id") == F.col("first.doc_id")) & (F.col("at") == F.col("first.at"))).alias("is_first")))
    return (repeated.groupBy("doc_id").agg(F.collect_list(F.struct("at", "first_doc_id", "is_first")).alias("found"))
            .mapInArrow(_merge, "doc_id long, first_word int, end_word int, first_doc_id long, is_first boolean"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the word spans that the last column lists."""
    for batch in batches:
        texts, last = [], batch.schema.names[-1]
        for text, spans in zip(batch["text"].to_pylist(), batch[last].to_pylist()):
            if spans:
                body = text.encode("utf-8", "replace")
                at = [(m.start(), m.end()) for m in WORD.finditer(body)]
                left, upto = [], 0
                for first, end in sorted((s["first_word"], s["end_word"]) for s in spans):
                    left.append(body[upto:max(upto, at[first][0])])
                    upto = max(upto, at[end - 1][1])
                text = b"".join([*left, body[upto:]]).decode("utf-8")
            texts.append(text)
        k = batch.schema.get_field_index("text")
        yield batch.set_column(k, "text", pa.array(texts, pa.string())).drop_columns([last])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of ``text``; the first copy of each stays.

    All rows and other columns stay as they are, and so does every text without
    repeats.
    """
    doc_id, spans = unused_name(docs, "cut_doc_id"), unused_name(docs, "cut_spans")
    later = (repeated_passages(docs).where("not is_first").groupBy("doc_id")
             .agg(F.collect_list(F.struct("first_word", "end_word")).alias(spans))
             .withColumnRenamed("doc_id", doc_id))
    joined = docs.join(later, docs["doc_id"] == later[doc_id], "left").drop(doc_id)
    return joined.mapInArrow(_cut, docs.schema)
