"""Joins of cleaned statistics to categories beyond the daily snapshot's id-only join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vidlake.functions.parse import plain_integer
from vidlake.layout import CLEAN_COLUMNS
from vidlake.plans.categories import categories_table, category_dimension
from vidlake.plans.quality import clean_rows_from_tables


def unmatched_rows(clean: DataFrame, categories: DataFrame) -> DataFrame:
    """Cleaned rows whose category_id equals no category id as text (the rows the snapshot drops)."""
    ids = categories.select(F.col("id").alias("category_id")).where(F.col("category_id").isNotNull()).distinct()
    return clean.join(ids, "category_id", "left_anti")


def unmatched_category_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Per region and category id: cleaned rows the id-only join would silently drop."""
    rows = unmatched_rows(clean_rows_from_tables(spark, tables), categories_table(spark, tables))
    return rows.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("video_id").alias("videos"))


def attach_regional_category(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each cleaned row with the category of its own country, matched on the numeric id.

    The dimension has one row per (country, id_value), so rows are neither
    multiplied nor lost; it is small (countries x categories) and joins by
    broadcast when adaptive execution measures it under the threshold.
    """
    keyed = clean.withColumn("_country", F.lower("region")).withColumn(
        "_id", plain_integer("category_id", "int"))
    dim = dimension.select(F.col("country").alias("_country"), F.col("id_value").alias("_id"),
                           F.col("title").alias("category_title"), "assignable", "channelid")
    return (keyed.join(dim, ["_country", "_id"], "left")
            .select(*CLEAN_COLUMNS, "category_title", "assignable", "channelid"))


def regional_category_join(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned statistics with their own country's category attached, one row per cleaned row."""
    return attach_regional_category(clean_rows_from_tables(spark, tables), category_dimension(spark, tables))
