"""Erasing videos from stored tables, replacing tables safely, and the whole daily job."""

import os

import pytest
from pyspark.sql import functions as F

from vidlake.layout import STAT_COLUMNS
from vidlake.sources import sinks


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names
            if not f.startswith(("_", "."))}


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10).write.parquet(path)
    broken = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("broken")).cast("long")).otherwise(F.col("id")).alias("id"))
    for write in (sinks.replace, sinks.compact):
        with pytest.raises(Exception, match="broken"):
            write(broken, path)
        assert spark.read.parquet(path).count() == 10
    sinks.replace(spark.read.parquet(path).where("id < 3"), path)
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [0, 1, 2]


def line(**values):
    return ",".join(values.get(c, "x") for c in STAT_COLUMNS) + "\n"
