"""Data-quality reports over the landed statistics files and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vidlake.functions.parse import is_missing, trending_day
from vidlake.functions.text import normalized_key
from vidlake.layout import CLEAN_COLUMNS, LANDING, STAT_COLUMNS, Landing
from vidlake.operators.transforms import drop_missing_rows
from vidlake.plans.lines import lines_from_tables, statistics_files
from vidlake.sources.tables import read_table


def clean_lines(lines: DataFrame) -> DataFrame:
    """The cleaning rule on landed lines: keep lines whose sixteen values and region are present."""
    return drop_missing_rows(lines.select(*CLEAN_COLUMNS), CLEAN_COLUMNS)


def clean_rows_from_tables(spark: SparkSession, tables: str, landing: Landing = LANDING) -> DataFrame:
    """Cleaned statistics rows computed from the landed-line tables (same rows the file job writes)."""
    return clean_lines(lines_from_tables(spark, tables, landing))


def dedupe_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct cleaned rows with the number of copies of each (repeated lines, retried files)."""
    clean = clean_rows_from_tables(spark, tables)
    return clean.groupBy(*CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def header_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics files whose header is not the standard sixteen-column layout."""
    files = read_table(spark, tables, "stat_files")
    std = F.array(*[F.lit(c) for c in STAT_COLUMNS])
    common_in_file = F.filter("header", lambda h: F.array_contains(std, h))
    common_in_std = F.filter(std, lambda s: F.array_contains(F.col("header"), s))
    return (files.where(F.col("header") != std)
            .select("file_id", "file_path",
                    F.filter(std, lambda s: ~F.array_contains(F.col("header"), s)).alias("missing_columns"),
                    F.filter("header", lambda h: ~F.array_contains(std, h)).alias("extra_columns"),
                    (common_in_file != common_in_std).alias("reordered")))


def file_load_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file: lines, lines kept by cleaning, and why the rest were dropped."""
    lines = lines_from_tables(spark, tables)
    any_missing = F.lit(False)
    for c in STAT_COLUMNS:
        any_missing = any_missing | is_missing(c)
    judged = lines.select("file_id", any_missing.alias("m"), F.col("region").isNull().alias("nr"))
    per = judged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("m") & ~F.col("nr"), 1)).alias("kept"),
        F.count(F.when(~F.col("m") & F.col("nr"), 1)).alias("no_region"),
        F.count(F.when(F.col("m"), 1)).alias("missing_value"))
    files = statistics_files(read_table(spark, tables, "stat_files"))
    counts = ["lines", "kept", "no_region", "missing_value"]
    return (files.join(per, "file_id", "left").fillna(0, counts)
            .select("file_id", "file_path", "region", *counts))


def content_fingerprint(values: list[str]) -> list[F.Column]:
    """Order-independent fingerprint of a multiset of lines: two 64-bit hash sums.

    Each line hashes its values together with their null pattern, so a null
    never collides with another position's null; sums are exact decimals.
    """
    cols = [F.col(c) for c in values]
    nulls = F.array(*[c.isNull() for c in cols])
    h1 = F.xxhash64(*cols, nulls).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), nulls, *reversed(cols)).cast("decimal(38,0)")
    return [F.sum(h1).alias("fp1"), F.sum(h2).alias("fp2")]


def redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics files whose content repeats a file landed earlier."""
    rows = read_table(spark, tables, "trending_rows")
    files = read_table(spark, tables, "stat_files").select("file_id", "file_path", "header", "landed_at")
    masked = rows.join(files.select("file_id", "header"), "file_id").select(
        "file_id", *[F.when(F.array_contains("header", c), F.col(c)).alias(c) for c in STAT_COLUMNS])
    prints = masked.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), *content_fingerprint(STAT_COLUMNS))
    landed = prints.join(files.select("file_id", "file_path", "landed_at"), "file_id")
    w = Window.partitionBy("lines", "fp1", "fp2")
    first = F.min_by("file_id", F.struct("landed_at", "file_id")).over(w)
    alike = (landed.withColumn("original_file_id", first)
             .where(F.col("original_file_id") != F.col("file_id"))
             .select("file_id", "file_path", "original_file_id", "lines"))
    return alike.join(files_with_equal_lines(masked, alike), ["file_id", "original_file_id"]).select(
        "file_id", "file_path", "original_file_id", "lines")


def files_with_equal_lines(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Of the (file_id, original_file_id) ``pairs`` those whose files hold the same lines equally often.

    Only the lines of these files are compared, each different line once.
    """
    pairs = pairs.select("file_id", "original_file_id")
    sides = (pairs.select(F.col("file_id").alias("pair"), "file_id", F.lit(1).alias("sign"))
             .unionByName(pairs.select(F.col("file_id").alias("pair"), F.col("original_file_id").alias("file_id"),
                                       F.lit(-1).alias("sign"))))
    surplus = (lines.join(sides, "file_id").groupBy("pair", *STAT_COLUMNS).agg(F.sum("sign").alias("surplus"))
               .where("surplus != 0").select(F.col("pair").alias("file_id")).distinct())
    return pairs.join(surplus, "file_id", "left_anti")


def late_line_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Files that brought lines for days older than their region had already received."""
    lines = (lines_from_tables(spark, tables)
             .select("file_id", "region", "landed_at", trending_day("trending_date").alias("day"))
             .where(F.col("region").isNotNull() & F.col("day").isNotNull()))
    files = statistics_files(read_table(spark, tables, "stat_files")).where(F.col("region").isNotNull())
    per_file = lines.groupBy("file_id").agg(F.max("day").alias("max_day"))
    marks_in = files.join(per_file, "file_id", "left").withColumn(
        "t", F.unix_micros(F.col("landed_at").cast("timestamp")))
    earlier = Window.partitionBy("region").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    marks = marks_in.withColumn("mark", F.max("max_day").over(earlier)).where(F.col("mark").isNotNull())
    late = (lines.join(marks.select("file_id", "mark"), "file_id")
            .where(F.col("day") < F.col("mark"))
            .groupBy("file_id").agg(F.count(F.lit(1)).alias("late_lines"),
                                    F.max(F.datediff("mark", "day")).cast("int").alias("max_days_late")))
    return late.join(files.select("file_id", "file_path", "region"), "file_id").select(
        "file_id", "file_path", "region", "late_lines", "max_days_late")


def channel_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Channel names that differ only in case, edge spaces or Unicode form."""
    rows = read_table(spark, tables, "trending_rows").where(F.col("channel_title").isNotNull())
    per_raw = rows.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("lines"))
    keyed = per_raw.withColumn("channel_key", normalized_key("channel_title"))
    videos = (rows.where(F.col("video_id").isNotNull()).select("channel_title", "video_id").distinct()
              .join(keyed.select("channel_title", "channel_key"), "channel_title")
              .groupBy("channel_key").agg(F.count_distinct("video_id").alias("videos")))
    per_key = keyed.groupBy("channel_key").agg(
        F.array_sort(F.collect_set("channel_title")).alias("variants"),
        F.sum("lines").alias("lines"))
    return (per_key.where(F.size("variants") >= 2)
            .join(videos, "channel_key", "left").fillna(0, ["videos"])
            .select("channel_key", "variants", "lines", "videos"))
