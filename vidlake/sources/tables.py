"""Access to the landed-object tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidlake.session import pin_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as scanned: Spark splits large files and groups small ones."""
    pin_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
