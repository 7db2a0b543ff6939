"""Writers that publish datasets: compaction, partitioned and partial overwrites, JSON Lines."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from vidlake.operators.transforms import column
from vidlake.session import work_path
from vidlake.sources import fs


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str] | str, *,
                      mode: str = "overwrite", dynamic: bool = True,
                      cluster: bool = True, fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` partitioned by ``keys``.

    ``dynamic`` replaces only the partitions present in ``df`` and keeps the
    rest. ``cluster`` rebalances rows on the keys first so each partition folder
    gets few files; the rebalance hint lets adaptive execution split a large
    partition value across several tasks instead of one hot task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if cluster:
        df = df.hint("rebalance", *keys)
    writer = df.write.mode(mode).partitionBy(*keys).format(fmt)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.options(**options).save(path)


def _partition_keys(df: DataFrame, n: int) -> DataFrame:
    """n integer keys whose hash sends key b to shuffle partition b, for b in 0..n-1.

    Hash partitioning places a row by pmod(hash(key), n); this finds, for every
    target partition, the smallest integer landing there. Its size is exactly n.
    """
    spark = df.sparkSession
    span = max(8 * n, 64)
    while True:
        found = (spark.range(span)
                 .select(F.col("id").alias("key"), F.pmod(F.hash("id"), F.lit(n)).alias("bucket"))
                 .groupBy("bucket").agg(F.min("key").alias("key")))
        if found.count() == n:
            return found
        span *= 4


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back, so that it is computed only once."""
    path = work_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``; it stays as it is if the new rows cannot be computed.

    An overwrite deletes the old files first. So the rows are written to the
    shared checkpoint folder before, and only copied from there; ``df`` may
    therefore also read the table that it replaces.
    """
    written(df, "replacement").write.mode("overwrite").parquet(path)


def compact(df: DataFrame, path: str, n: int = 1, *, fmt: str = "parquet") -> None:
    """Replace the dataset at ``path`` with exactly ``n`` files (fewer only if it has fewer rows).

    The rows are written once and then dealt round-robin by their place in the
    written files, so every file gets floor or ceil of rows/n rows and none is
    empty. ``df`` may read the table that it replaces. The rows in each written
    file and the n-row key map are the only things that are joined.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    rows = written(df, "compaction")
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.partitionBy(F.lit(0)).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    offsets = (placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
               .select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    dealt = placed.join(offsets, "_file").withColumn("bucket", F.pmod(F.col("_offset") + F.col("_row"), F.lit(n)).cast("bigint"))
    keyed = dealt.join(F.broadcast(_partition_keys(df, n)), "bucket")
    keyed.repartition(n, "key").select(*map(column, df.columns)).write.mode("overwrite").format(fmt).save(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines with nulls written as null rather than left out."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def data_files(df_or_path, spark=None) -> list[str]:
    """Data files of a dataset folder, hidden and marker files excluded."""
    if isinstance(df_or_path, DataFrame):
        return sorted(df_or_path.inputFiles())
    return sorted(p for p, _ in fs.list_files(spark, df_or_path))
