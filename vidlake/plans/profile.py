"""A profile of every column of the landed statistics, so that a bad export shows before it is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vidlake.layout import STAT_COLUMNS
from vidlake.plans.lines import lines_from_tables


def profile_columns(rows: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """One row per value of ``group`` (null is one) and column: how full, how varied, and what dominates.

    Values are counted as they are: null and '' are no value, a lone space is
    one. Every line is turned into one row per column; equal values are counted
    before the shuffle, and then each distinct value is one row, so a value
    that fills a column costs no more than a rare one.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(c), F.lit("")).alias("value"))
                                for c in columns]))
    values = (rows.select(group, cells.alias("cell")).groupBy(group, "cell.column_name", "cell.value")
              .agg(F.count(F.lit(1)).alias("n")))
    filled = F.col("value").isNotNull()
    # The largest count with the smallest value: as a minimum, so that no group is sorted or collected.
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("n"), F.col("value").alias("value"))))
    length = F.length("value")
    return (values.groupBy(group, "column_name")
            .agg(F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
                 F.count("value").alias("distinct_values"), F.min(length).alias("shortest"), F.max(length).alias("longest"),
                 top.alias("top"))
            .select(group, "column_name", "lines", "filled", "distinct_values", "shortest", "longest",
                    F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count")))


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The profile of the sixteen statistics columns per region; lines without a region form a group of their own."""
    return profile_columns(lines_from_tables(spark, tables), "region", STAT_COLUMNS)
