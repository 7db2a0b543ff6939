"""Category documents: conversion, JSON Lines, dimension building and checks.

Documents are whole-file JSON objects holding an ``items`` array. The file
jobs read them from storage with Spark's multi-line JSON reader; the table
variants parse the landed bodies with ``from_json`` and give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from vidlake.functions.parse import is_digits, is_json_object
from vidlake.functions.paths import file_name, uri_path
from vidlake.layout import CATEGORY_COLUMNS, DOCUMENT_SCHEMA, LANDING, Landing
from vidlake.operators.transforms import drop_columns, explode_items, project_category_fields
from vidlake.sources import files as rd
from vidlake.sources import sinks
from vidlake.sources.tables import read_table


# ---- file jobs ----------------------------------------------------------------

def flatten_documents(docs: DataFrame) -> DataFrame:
    """Envelope dropped, one row per items element, six fixed category columns."""
    return project_category_fields(explode_items(drop_columns(docs, ["etag", "kind"])))


def categories_to_parquet(spark: SparkSession, source: str, target: str, files: int = 1) -> DataFrame:
    """Convert every ``*.json`` document below ``source`` into the category table at ``target``.

    Broken, empty or item-less documents give no rows and do not stop the job.
    The table is replaced by exactly ``files`` Parquet files; the written table
    is returned as read back.
    """
    docs = rd.read_json_documents(spark, source, DOCUMENT_SCHEMA)
    sinks.compact(flatten_documents(docs), target, files)
    return spark.read.parquet(target)


def landed_categories_to_parquet(spark: SparkSession, landing: str, target: str, files: int = 1) -> DataFrame:
    """The same conversion for documents that were landed as records with their ``body``."""
    docs = parse_documents(spark.read.parquet(landing)).where("is_object").select("doc.*")
    sinks.compact(flatten_documents(docs), target, files)
    return spark.read.parquet(target)


def categories_to_jsonl(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the documents' items as JSON Lines, one whole item per line, replacing ``target``.

    The item schema is inferred, so extra nested fields are kept; null fields
    are written as null.
    """
    docs = rd.read_json_documents(spark, source, schema=None)
    if "items" not in docs.columns:
        raise ValueError(f"no document below {source} has an items array")
    items = docs.select(F.explode("items").alias("item")).select("item.*")
    sinks.write_jsonl(items, target)
    return spark.read.json(target)


def categories_from_jsonl(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read JSON Lines category items back as a flat table."""
    from vidlake.layout import ITEM_SCHEMA
    lines = rd.read_jsonl(spark, path, ITEM_SCHEMA, mode)
    return lines.select("etag", "id", "kind", F.col("snippet.assignable").alias("assignable"),
                        F.col("snippet.channelId").alias("channelId"), F.col("snippet.title").alias("title"))


def read_named_documents(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Summaries of exactly the named documents below ``root``; fails on a missing or broken one."""
    keys = list(dict.fromkeys(keys))
    paths = [f"{root.rstrip('/')}/{k}" for k in keys]
    docs = rd.read_json_objects(spark, paths, DOCUMENT_SCHEMA)
    path_to_key = spark.createDataFrame(
        [(rd.fs.path_part(spark, p), k) for p, k in zip(paths, keys)], "file string, object_key string")
    return (docs.withColumn("file", uri_path("source_file")).join(F.broadcast(path_to_key), "file")
            .select("object_key", "kind", "etag", F.size("items").alias("item_count"))
            .withColumn("item_count", F.when(F.col("item_count") >= 0, F.col("item_count")).cast("int")))


# ---- documents held in the landed-object table ---------------------------------

def current_objects(objects: DataFrame, prefix: str, suffix: str = ".json") -> DataFrame:
    """Latest landing per key for keys below ``prefix`` ending in ``suffix``."""
    return (objects.where(F.col("file_path").startswith(prefix) & F.col("file_path").endswith(suffix))
            .groupBy("file_path")
            .agg(F.max_by(F.struct("doc_id", "body", "landed_at"), F.struct("landed_at", "doc_id")).alias("o"))
            .select("file_path", "o.*"))


def parse_documents(objects: DataFrame) -> DataFrame:
    """Parse bodies; ``is_object`` tells whether the body is one JSON object."""
    return objects.select("*", is_json_object("body").alias("is_object"),
                          F.from_json("body", DOCUMENT_SCHEMA).alias("doc"))


def current_documents(spark: SparkSession, tables: str, landing: Landing = LANDING) -> DataFrame:
    docs = current_objects(read_table(spark, tables, "category_docs"), landing.reference_prefix)
    return parse_documents(docs).where("is_object")


def category_rows(spark: SparkSession, tables: str, landing: Landing = LANDING) -> DataFrame:
    """The six-column category rows of all current documents, parsed from the table."""
    docs = current_documents(spark, tables, landing)
    return project_category_fields(docs.select(F.explode("doc.items").alias("item")))


def category_dimension(spark: SparkSession, tables: str, landing: Landing = LANDING) -> DataFrame:
    """One row per (country, numeric category id) from the current documents.

    Within a document the first item with an id wins; when two current
    documents name the same country, the later-landed document wins.
    """
    docs = current_documents(spark, tables, landing)
    name = file_name("file_path")
    country = F.when(name.endswith("_category_id.json"),
                     F.lower(F.regexp_extract(name, r"^(.*)_category_id\.json$", 1)))
    items = docs.select("file_path", "landed_at", country.alias("country"),
                        F.posexplode("doc.items").alias("pos", "item"))
    usable = items.where(F.col("country").isNotNull() & is_digits("item.id"))
    keyed = usable.select(
        "country", F.col("item.id").try_cast("int").alias("id_value"),
        F.struct(F.col("item.id").alias("id_text"), F.col("item.snippet.title").alias("title"),
                 F.col("item.snippet.assignable").alias("assignable"),
                 F.col("item.snippet.channelId").alias("channelid"),
                 F.col("file_path").alias("source_key")).alias("v"),
        F.struct("landed_at", "file_path", (F.lit(0) - F.col("pos")).alias("first")).alias("o"))
    return (keyed.groupBy("country", "id_value").agg(F.max_by("v", "o").alias("v"))
            .select("country", "id_value", "v.*"))


def category_title_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Category ids whose title differs between country documents."""
    dim = category_dimension(spark, tables).where(F.col("title").isNotNull())
    return (dim.groupBy("id_value").agg(
        F.array_sort(F.collect_set("title")).alias("titles"),
        F.count_distinct("country").alias("countries"),
        F.array_sort(F.collect_set("country")).alias("documents"))
        .where(F.size("titles") >= 2))


def categories_table(spark: SparkSession, tables: str) -> DataFrame:
    """Current category rows with exactly the category-table columns."""
    return category_rows(spark, tables).select(*CATEGORY_COLUMNS)
