"""Document fingerprints by winnowing: a small, position-keeping sample of a text's rolling hashes.

Every run of ``GRAM`` words has a rolling (cyclic polynomial) hash; of every
``WINDOW`` consecutive hashes the smallest is kept, the rightmost one on ties.
Two texts that share ``GRAM + WINDOW - 1`` words in a row therefore always
share a kept hash, at positions that show where. Everything is DataFrame
functions.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window, functions as F

from vidlake.llm.common import words

GRAM = 5
WINDOW = 8
LOW = 2 ** 32 - 1
MAX_PARTS = 2000


def _rotated(x: Column, by: int) -> Column:
    return F.shiftleft(x, by).bitwiseOR(F.shiftrightunsigned(x, 64 - by))


def _appended(runs: str, more: str, after: int, length: int) -> Column:
    """Rolling hashes of longer runs: each run of ``runs`` followed by the ``length``-word run of ``more`` behind it."""
    return F.transform(runs, lambda x, i: _rotated(x, length).bitwiseXOR(F.coalesce(F.get(more, i + after), F.lit(0))))


def _smaller(ranked: str, after: int) -> Column:
    return F.transform(ranked, lambda x, i: F.least(x, F.get(ranked, i + after)))


def with_fingerprint(df: DataFrame, text: Column, hashes: str, positions: str) -> DataFrame:
    """Add the kept hashes (array<bigint>) and their word positions (array<bigint>, ascending).

    A text of fewer than ``GRAM`` words has one hash over all of them; a null
    or wordless text has empty arrays. Hashes of five words are put together
    from those of one, two and four, and minima of eight hashes from those of
    two and four, so the work per word does not depend on the window.
    """
    def ranked(g: Column, i: Column) -> Column:
        """The hash's top bits above the position counted from the far end: the minimum is the rightmost on ties."""
        return F.shiftleft(F.shiftrightunsigned(g, 33), 32).bitwiseOR(F.lit(LOW) - i)

    def starts(array: str, length: int) -> Column:
        """The entries from which ``length`` follow; the first one if there are fewer."""
        return F.slice(array, F.lit(1), F.greatest(F.size(array) - (length - 1), F.lit(1)))

    return (df
            .withColumn("_one", F.transform(words(text), lambda w: F.xxhash64(w)))
            .withColumn("_two", _appended("_one", "_one", 1, 1))
            .withColumn("_four", _appended("_two", "_two", 2, 2))
            .withColumn("_grams", _appended("_four", "_one", 4, 1))
            .withColumn("_grams", starts("_grams", GRAM))
            .withColumn("_best", F.transform("_grams", ranked))
            .withColumn("_best", _smaller("_best", 1))
            .withColumn("_best", _smaller("_best", 2))
            .withColumn("_best", _smaller("_best", 4))
            .withColumn("_best", F.array_distinct(starts("_best", WINDOW)))
            .withColumn(positions, F.transform("_best", lambda p: F.lit(LOW) - p.bitwiseAND(F.lit(LOW))))
            .withColumn(hashes, F.transform(positions, lambda p: F.get("_grams", p.cast("int"))))
            .drop("_one", "_two", "_four", "_grams", "_best"))


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two hash arrays; 1 if both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def as_text(hashes: str, positions: str) -> Column:
    """A fingerprint as text: ``position:hash`` in order, separated by spaces."""
    pairs = F.zip_with(positions, hashes, lambda p, h: F.concat_ws(":", p.cast("string"), F.lower(F.hex(h))))
    return F.array_join(pairs, " ")


def _part(borders: str, key: str, parts: int) -> Column:
    """How many of the ascending ``borders`` are not above the key, by binary search; 0 without borders."""
    steps = F.array(*[F.lit(2 ** k) for k in reversed(range(parts.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(borders, at + step - 1) <= F.col(key), at + step).otherwise(at))


def _with_ranges(df: DataFrame, key: str, parts: int) -> DataFrame:
    """Add ``_range``, ascending in the key, of about equally many rows each, however the keys are spread.

    The borders are quantiles of the keys, then quantiles within each of those
    parts: ``parts`` squared ranges from ``parts`` short arrays.
    """
    if parts == 1:
        return df.withColumn("_range", F.when(F.col(key).isNull(), -1).otherwise(0))
    borders = F.percentile_approx(key, [k / parts for k in range(1, parts)], 10 * parts)
    outer = df.select(key).agg(borders).scalar()
    placed = df.withColumn("_outer", outer).withColumn("_part", _part("_outer", key, parts)).drop("_outer")
    within = placed.where(F.col(key).isNotNull()).groupBy("_part").agg(borders.alias("_inner"))
    return (placed.join(F.broadcast(within), "_part", "left")
            .withColumn("_range", F.when(F.col(key).isNull(), -1)
                        .otherwise(F.col("_part") * parts + _part("_inner", key, parts)))
            .drop("_part", "_inner"))


def with_successor(df: DataFrame, columns: list[str], key: str = "doc_id", rows_per_range: int = 1024) -> DataFrame:
    """Add ``next_<column>`` from the row that follows in ascending key order; the first row follows the last.

    Rows are dealt into ranges of the key that hold about equally many rows,
    and each range also gets a copy of the first row of the next one, so no
    window ever spans more than a range and the rows are shuffled once. There
    are at most ``MAX_PARTS`` squared ranges, so the table of their borders may
    be broadcast; beyond four billion rows the ranges grow, and windows spill.
    A null key comes first; rows with equal keys follow one another.
    """
    parts = min(MAX_PARTS, max(1, ceil(sqrt(df.count() / rows_per_range))))
    rows = _with_ranges(df, key, parts)
    starts = rows.groupBy("_range").agg(F.min(key).alias("_first"))
    order = Window.orderBy("_range")
    starts = (starts.select("_first", F.lag("_range").over(order).alias("_before"),
                            F.max("_range").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("_last"))
              .select("_first", F.coalesce("_before", "_last").alias("_before")))
    borrowed = (rows.join(F.broadcast(starts), rows[key].eqNullSafe(starts["_first"]))
                .withColumn("_range", F.col("_before")).drop("_first", "_before"))
    both = rows.withColumn("_copy", F.lit(False)).unionByName(borrowed.withColumn("_copy", F.lit(True)))
    within = Window.partitionBy("_range").orderBy("_copy", key, *columns)
    return (both.withColumns({f"next_{c}": F.lead(c).over(within) for c in columns})
            .where(~F.col("_copy")).drop("_range", "_copy"))
