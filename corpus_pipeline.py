"""From raw documents to tokens: five stages, each working on all that the one before it kept.

Every stage takes (session, documents, folder of the tables) and returns a
DataFrame, which is written as Parquet and read again as the next stage's
documents. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vidlake.llm import bpe, mixing, near_duplicates, quality_rules, repeats
from vidlake.llm.common import read, saved, words
from vidlake.llm.queries import MIX_REPEATS, MIX_SHARE, MIX_WEIGHTS


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fixed or learned quality rules reject."""
    return quality_rules.without_rejected(docs, read(spark, sf_dir, "labels"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_copies(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 50 words or more that an earlier document (or part) already has."""
    return repeats.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use each document as often as the target weights of the sources ask: not at all, once or twice."""
    sized = docs.select(F.struct("*").alias("_row"), "doc_id", F.array("source").alias("sources"),
                        F.size(words(F.col("text"))).cast("long").alias("size"))
    sizes = {r["source"]: r["size"] for r in
             sized.groupBy(F.col("_row.source")).agg(F.sum("size").alias("size")).collect()}
    targets = mixing.target_words(sizes, MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS)
    mixed = mixing.mix(sized, targets, MIX_REPEATS)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("_row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.encode(docs)


STAGES = [("quality rules", quality), ("near-duplicate removal", near_dedup), ("repeated-passage removal", passage_dedup),
          ("source mixing", mix_sources), ("tokenizing", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, with a written table between them."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
