"""Near-duplicate documents: b-bit MinHash finds candidates, full shingle sets confirm them.

A document is its set of distinct five-word shingles. Documents with equal sets
are one class from the start, whatever their number. 50 bands of 6 minima lose
a pair at a similarity of exactly 0.75 with a chance of 6 in 100,000, and more
similar ones more rarely. Of 192 minima only the lowest two bits are kept, packed
into six numbers; bit counts of two signatures give the share of equal bits,
and with chance agreement taken off, an estimate of the similarity that spares
most wrong candidates the full comparison.

A large group of near copies costs about one comparison per member, and no link
between groups is lost: first every document is compared with one that heads
most of its buckets, then the components that meet in a bucket by one document
each until none join, and at last whatever shares a bucket but is still not
connected. Edited copies of one text are often almost similar enough, in numbers
that grow with the square of their group; ten times longer signatures, made for
these documents alone, rule such pairs out before any text is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from vidlake.llm.common import WordHashes, run_hashes, saved, text_hashes
from vidlake.operators.graph import connected_components

SHINGLE = 5
BANDS, BAND_ROWS = 50, 6
PLANES = 2  # bits kept of each minimum
SIGNED, LONG_SIGNED = 192, 3072  # number of minima in the signature and in the long one
MARGIN, LONG_MARGIN = 0.25, 0.04  # six and five standard errors of the estimates


def shingles(text: str | None, table: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; its whole word sequence is one if it is shorter than a shingle."""
    found = text_hashes(text, table)
    return np.unique(run_hashes(found, min(SHINGLE, len(found)))) if len(found) else found


def _minima(found: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, taken in blocks of bounded memory."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 1024):
        np.minimum(out, (short[k:k + 1024, None] * factors + offsets).min(axis=0), out=out)
    return out


def _functions(number: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of hash functions."""
    rng = np.random.default_rng(seed)
    return (rng.integers(0, 2 ** 31, number, np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2 ** 32, number, np.uint32))


def _packed(minima: np.ndarray) -> np.ndarray:
    """The lowest bits of the minima, 64 to a number, one plane after the other."""
    mixed = minima ^ (minima >> np.uint32(15))
    return np.concatenate([np.packbits((mixed >> np.uint32(k)) & np.uint32(1)).view(np.int64) for k in range(PLANES)])


def _sign_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors, offsets = _functions(LONG_SIGNED, 21)
    table = WordHashes()
    for batch in batches:
        planes = [_packed(_minima(shingles(text.as_py(), table), factors, offsets)) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(planes, pa.list_(pa.int64()))], ["doc_id", "planes"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors, offsets = _functions(BANDS * BAND_ROWS, 20)
    table = WordHashes()
    for batch in batches:
        sizes, digests, planes, bands = [], [], [], []
        for text in batch["text"]:
            found = shingles(text.as_py(), table)
            sizes.append(len(found))
            if not len(found):
                digests.append(None)
                planes.append([])
                bands.append([])
                continue
            digests.append(blake2b(found.tobytes(), digest_size=16).digest())
            minima = _minima(found, factors, offsets)
            planes.append(_packed(minima[:SIGNED]))
            keys = run_hashes(np.concatenate([np.arange(BANDS, dtype=np.uint64)[:, None],
                                              minima.reshape(BANDS, BAND_ROWS)], axis=1, dtype=np.uint64).ravel(),
                              BAND_ROWS + 1)[::BAND_ROWS + 1]
            bands.append(keys.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(planes, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "planes", "bands"])


def _estimate(a: str, b: str, signed: int, used: int) -> Column:
    """Similarity estimated from two packed signatures, corrected for minima that agree in the kept bits by chance.

    The signatures hold ``signed`` minima, of which the first ``used`` are compared.
    """
    per_plane = signed // 64

    def unequal(k: Column) -> Column:
        return F.bit_count(_any_bit([F.get(a, k + p * per_plane).bitwiseXOR(F.get(b, k + p * per_plane))
                                     for p in range(PLANES)]))

    if used <= SIGNED:
        differing = sum((unequal(F.lit(k)) for k in range(1, used // 64)), unequal(F.lit(0)))
    else:  # a loop: written out, the generated method would be too long for the JVM to compile
        differing = F.aggregate(F.sequence(F.lit(0), F.lit(used // 64 - 1)), F.lit(0), lambda n, k: n + unequal(k))
    agreeing = 1 - differing / used
    chance = 2.0 ** -PLANES
    return (agreeing - chance) / (1 - chance)


def _any_bit(columns: list[Column]) -> Column:
    out = columns[0]
    for c in columns[1:]:
        out = out.bitwiseOR(c)
    return out


def _confirm(similarity_percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, last, pivot = WordHashes(), None, None
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(batch["b"].to_pylist(), batch["text_a"], batch["text_b"]):
                if b != last:
                    last, pivot = b, shingles(text_b.as_py(), table)
                own = shingles(text_a.as_py(), table)
                common = len(np.intersect1d(own, pivot, assume_unique=True))
                keep.append(100 * common >= similarity_percent * (len(own) + len(pivot) - common))
            yield batch.select(["of_a", "of_b"]).filter(pa.array(keep, pa.bool_()))
    return check


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """of_a and of_b, the components of documents a and b, where the full shingle sets of a and b are similar enough."""
    with_texts = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return with_texts.select("of_a", "of_b", "b", "text_a", "text_b").mapInArrow(_confirm(percent), "of_a long, of_b long")


def _merged(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """``rows`` with each component replaced by the one that it became part of."""
    into = merges.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return (rows.join(into, "component", "left")
            .withColumn("component", F.coalesce("into", "component")).drop("into"))


def components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The near-duplicate component of every document.

    Links texts whose shingle sets overlap by ``percent`` of their union or
    more. Returns one row per row of ``docs`` (doc_id, text): doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (whether that is the document itself). Null and wordless texts are
    linked with nothing. Rows that share a doc_id count as one document for
    their links; a row without doc_id takes no part and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(docs.mapInArrow(_sign, "doc_id long, n_shingles long, digest binary, planes array<long>, "
                                          "bands array<long>"), "signatures")
    classes = saved(signed.where("digest is not null and doc_id is not null").groupBy("digest")
                    .agg(F.min("doc_id").alias("doc_id")), "classes")
    members = signed.join(classes, ["digest", "doc_id"], "left_semi").dropDuplicates(["doc_id"])

    in_bands = members.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = in_bands.groupBy("bucket").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("other"))
    buckets = saved(in_bands.join(shared.where("b < other").select("bucket", "b"), "bucket"), "buckets")
    taking_part = buckets.select("doc_id").distinct()
    signs = saved(signed.select("doc_id", "n_shingles", "planes").join(taking_part, "doc_id", "left_semi")
                  .dropDuplicates(["doc_id"]), "candidate-signatures")
    texts = saved(docs.join(taking_part, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")

    def side(df: DataFrame, x: str, *more: str) -> DataFrame:
        return df.select(*more, *[F.col(c).alias(x if c == "doc_id" else f"{c}_{x}")
                                  for c in df.columns if c not in more])

    like_sized = 100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")

    def likely(signed: int, used: int, margin: float) -> Column:
        return _estimate("planes_a", "planes_b", signed, used) >= percent / 100 - margin

    def confirmed(pairs: DataFrame) -> DataFrame:
        hopeful = (pairs.join(side(signs, "a"), "a").join(side(signs, "b"), "b")
                   .where(like_sized & likely(SIGNED, SIGNED, MARGIN))
                   .select("a", "b", "of_a", "of_b"))
        return saved(_linked(hopeful, texts, percent), "links")

    def apart(placed: DataFrame) -> DataFrame:
        """The rows of buckets whose documents are not all in one component yet."""
        mixed = placed.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last"))
        return saved(placed.join(mixed.where("first < last").select("bucket", "first"), "bucket"), "apart")

    # Each document with the one that is first in most of its buckets.
    nearest = (buckets.where("doc_id != b").groupBy("doc_id", "b").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(F.col("doc_id").alias("a")).agg(F.max(F.struct("n", (-F.col("b")).alias("first"))).alias("best"))
               .select("a", (-F.col("best.first")).alias("b")))
    links = confirmed(nearest.select("a", "b", F.col("a").alias("of_a"), F.col("b").alias("of_b")))
    rest = buckets.select("bucket", "doc_id", F.col("doc_id").alias("component"))
    merges = []
    while True:
        # Only components that a new link joins take part; buckets that are all one component are done with.
        merges.append(saved(connected_components(links, "of_a", "of_b"), "merges"))
        rest = apart(_merged(rest.select("bucket", "doc_id", "component"), merges[-1]))
        # One document of each component in a bucket with one of the bucket's first component.
        heads = rest.groupBy("bucket", "component", "first").agg(F.min("doc_id").alias("doc_id"))
        firsts = heads.where("component = first").select("bucket", F.col("doc_id").alias("b"), F.col("first").alias("of_b"))
        others = heads.where("component > first").select("bucket", F.col("doc_id").alias("a"), F.col("component").alias("of_a"))
        links = confirmed(others.join(firsts, "bucket").select("a", "b", "of_a", "of_b").distinct())
        if links.isEmpty():
            break

    # Whatever shares a bucket and is still apart is compared by long signatures, and in full if those are alike.
    long_signs = saved(texts.join(rest.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text")
                       .mapInArrow(_sign_long, "doc_id long, planes array<long>"), "long-signatures")
    rest = saved(rest.drop("first").join(signs.select("doc_id", "n_shingles"), "doc_id").join(long_signs, "doc_id"),
                 "apart-signed")
    # The estimates are part of the join's condition, the cheaper one first: unlikely pairs never leave it.
    across = (side(rest, "a", "bucket").join(side(rest, "b", "bucket"), "bucket")
              .where((F.col("component_a") > F.col("component_b")) & like_sized
                     & likely(LONG_SIGNED, SIGNED, MARGIN) & likely(LONG_SIGNED, LONG_SIGNED, LONG_MARGIN))
              .select("a", "b", F.col("component_a").alias("of_a"), F.col("component_b").alias("of_b")).distinct())
    more = saved(_linked(across, texts, percent), "more-links")
    if not more.isEmpty():
        merges.append(connected_components(more, "of_a", "of_b"))

    placed = classes.withColumnRenamed("doc_id", "component")
    for merge in merges:
        placed = _merged(placed, merge)
    placed_classes = saved(placed.select("digest", F.col("component").alias("component_id")), "placed")
    return (signed.select("doc_id", "n_shingles", "digest").join(placed_classes, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, the one of smallest doc_id.

    A doc_id that occurs in several rows keeps one of them. Null and wordless
    texts and rows without doc_id all stay.
    """
    first = components(docs.where("doc_id is not null"), percent).where("kept").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
