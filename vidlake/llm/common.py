"""Helpers shared by the text operators: words, word hashes and tables that cut lineage."""

from __future__ import annotations

import uuid

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vidlake.session import ensure_checkpoint_dir

# A word is a maximal run of characters other than the six ASCII white-space ones.
WORD_GAP = r"[ \t-\r]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder that nothing else uses."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder below the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    and a table that is used twice is computed once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model may learn from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "utf-8")) % 5 == 0, F.lit(False))


class WordHashes(dict):
    """64-bit hash of each word, remembered while the table stays small."""

    LIMIT = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        self[word] = value
        return value


def text_hashes(text: str | None, table: WordHashes) -> np.ndarray:
    """Hashes of a text's words in order, with A-Z lower-cased."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(table.__getitem__, found), np.uint64, len(found))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rolling hash of every run of ``length`` consecutive words (polynomial, modulo 2**64)."""
    base = np.uint64(0x9E3779B97F4A7C15)
    out = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        out = out * base + hashes[k:k + len(out)]
    return out ^ (out >> np.uint64(29))


def bounded_sample(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows, picked by a hash of the key; all rows if there are fewer."""
    share = rows / max(1, df.count())
    if share >= 1:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000_000)) < int(share * 1_000_000_000))
