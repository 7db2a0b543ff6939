"""Statistics lines as landed, validated and typed, and their latest version per day.

The landed-object tables hold one row per data line of a statistics CSV file
(``trending_rows``) and one row per landed file (``stat_files``). Everything
here is a declarative plan over them: a broadcast-sized file table joined to
the lines, built-in expressions for validation, and a single aggregation for
the latest-wins step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vidlake.functions.parse import (counter, flag, instant, is_counter, is_digits, is_flag,
                                     tag_list, trending_day, empty_to_null)
from vidlake.functions.paths import first_folder_value, strip_prefix
from vidlake.layout import LANDING, STAT_COLUMNS, Landing
from vidlake.session import pin_utc, scratch_folder
from vidlake.sources import sinks
from vidlake.sources.tables import read_table


def region_of_key(file_path: Column | str, landing: Landing = LANDING) -> Column:
    """Region of a statistics object key: text after '=' in the folder right below the root."""
    return first_folder_value(strip_prefix(file_path, landing.statistics_prefix))


def statistics_files(stat_files: DataFrame, landing: Landing = LANDING) -> DataFrame:
    """stat_files with the region each file's path gives and, per column, whether the header has it."""
    present = [F.array_contains("header", c).alias(f"_has_{c}") for c in STAT_COLUMNS]
    return stat_files.select("file_id", "file_path", "header", "landed_at",
                             region_of_key("file_path", landing).alias("region"), *present)


def raw_lines(trending_rows: DataFrame, stat_files: DataFrame, landing: Landing = LANDING) -> DataFrame:
    """Every landed line with its file's path, landing time and region.

    A column that is not in the file's header is null for the file's lines.
    Region and header membership are computed once per file on the file
    table, which is one row per landed file, orders of magnitude smaller than
    the lines, so adaptive execution broadcasts it and the lines never shuffle.
    """
    files = statistics_files(stat_files, landing)
    joined = trending_rows.join(files, "file_id")
    masked = [F.when(F.col(f"_has_{c}"), F.col(c)).alias(c) for c in STAT_COLUMNS]
    return joined.select("file_id", "line_no", "file_path", "landed_at", "region", *masked)


def lines_from_tables(spark: SparkSession, tables: str, landing: Landing = LANDING) -> DataFrame:
    return raw_lines(read_table(spark, tables, "trending_rows"),
                     read_table(spark, tables, "stat_files"), landing)


# Validation rules in the order a failing line reports them.
def validation_rules() -> list[tuple[str, Column]]:
    return [
        ("no_region", F.col("region").isNotNull()),
        ("no_video_id", F.col("video_id").isNotNull() & (F.col("video_id") != "")),
        ("bad_trending_date", trending_day("trending_date").isNotNull()),
        ("bad_category_id", is_digits("category_id")),
        ("bad_views", is_counter("views")),
        ("bad_likes", is_counter("likes")),
        ("bad_dislikes", is_counter("dislikes")),
        ("bad_flag", is_flag("comments_disabled") & is_flag("ratings_disabled")
         & is_flag("video_error_or_removed")),
    ]


def failure_reason() -> Column:
    """The first rule a line breaks, or null when it passes them all."""
    expr = None
    for name, passes in validation_rules():
        failed = ~F.coalesce(passes, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


TYPED_COLUMNS = [
    "file_id", "line_no", "video_id", "region", "trending_day", "title", "channel_title",
    "category_id", "published_at", "tags", "views", "likes", "dislikes", "comment_count",
    "comments_disabled", "ratings_disabled", "video_error_or_removed", "description",
]


def typed_columns() -> list[Column]:
    return [
        F.col("file_id"), F.col("line_no"), F.col("video_id"), F.col("region"),
        trending_day("trending_date").alias("trending_day"),
        F.col("title"), F.col("channel_title"),
        F.col("category_id").try_cast("int").alias("category_id"),
        instant("publish_time").alias("published_at"),
        tag_list("tags").alias("tags"),
        counter("views").alias("views"),
        counter("likes").alias("likes"),
        counter("dislikes").alias("dislikes"),
        counter("comment_count").alias("comment_count"),
        flag("comments_disabled").alias("comments_disabled"),
        flag("ratings_disabled").alias("ratings_disabled"),
        flag("video_error_or_removed").alias("video_error_or_removed"),
        empty_to_null("description").alias("description"),
    ]


def with_reason(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", failure_reason())


def typed_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that pass validation, cast to typed columns (plus any ``keep`` columns)."""
    passing = with_reason(lines).where(F.col("reason").isNull())
    return passing.select(*typed_columns(), *keep)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail validation with the first rule they break and their raw values."""
    return (with_reason(lines).where(F.col("reason").isNotNull())
            .select("file_id", "line_no", "reason",
                    F.array(*[F.col(c) for c in STAT_COLUMNS]).alias("raw_values")))


def typed_statistics_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Validated statistics lines with typed columns, computed without writing."""
    return typed_lines(lines_from_tables(spark, tables))


def validate_statistics(spark: SparkSession, tables: str, typed_path: str, quarantine_path: str) -> None:
    """Publish the typed table (by region) and the quarantine table in one pass over the lines.

    The lines are checkpointed with their verdict once, so the two outputs do
    not parse the raw lines twice. They are clustered by region for the typed
    table before they are parsed, which spreads that work too.
    """
    judged = with_reason(lines_from_tables(spark, tables).hint("rebalance", "region")).checkpoint()
    typed = judged.where(F.col("reason").isNull()).select(*typed_columns())
    sinks.write_partitioned(typed, typed_path, "region", mode="overwrite", dynamic=False, cluster=False)
    quarantined_lines(judged.drop("reason")).write.mode("overwrite").parquet(quarantine_path)


def _validated(spark: SparkSession, tables: str, typed_path: str | None, quarantine_path: str | None):
    typed_path = typed_path or scratch_folder(spark, "typed")
    quarantine_path = quarantine_path or scratch_folder(spark, "quarantine")
    validate_statistics(spark, tables, typed_path, quarantine_path)
    return typed_path, quarantine_path


def typed_statistics(spark: SparkSession, tables: str, typed_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Validate every landed line, write the typed table and the quarantine, return the typed table.

    Without paths, both tables go to fresh folders below the shared checkpoint folder.
    """
    typed_path, _ = _validated(spark, tables, typed_path, quarantine_path)
    schema = typed_statistics_frame(spark, tables).schema
    return spark.read.schema(schema).parquet(typed_path).select(*TYPED_COLUMNS)


def quarantine_lines(spark: SparkSession, tables: str, typed_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Validate every landed line, write both tables, return the quarantine with the first broken rule."""
    _, quarantine_path = _validated(spark, tables, typed_path, quarantine_path)
    return spark.read.parquet(quarantine_path)


def latest_per_video_day(typed: DataFrame) -> DataFrame:
    """One row per (video_id, region, trending_day): the line of the latest-landed file wins.

    Ties go to the larger file_id, then the larger line_no. A single
    aggregation does it: partial aggregation on the map side collapses
    repeats before the shuffle, so a hot key never lands whole in one task.
    ``versions`` counts distinct counter tuples, nulls equal.
    """
    order = F.struct("landed_at", "file_id", "line_no")
    # One aggregate for each column, so that the planner drops those a query does not use before the shuffle.
    keys = ["video_id", "region", "trending_day"]
    winner = [F.max_by(c, order).alias(c) for c in typed.columns if c not in keys]
    versions = F.count_distinct(F.struct("views", "likes", "dislikes", "comment_count")).alias("versions")
    return typed.groupBy(*keys).agg(*winner, versions)


def latest_per_video(typed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per video with ``columns``: the winning line of its latest trending day (ties: smallest region).

    The same line as the last of ``latest_per_video_day``, found in one
    aggregation, so that long texts are shuffled once.
    """
    pin_utc(typed.sparkSession)

    def larger_first(value: Column) -> Column:
        return F.coalesce(-value, F.lit(2 ** 63 - 1))

    order = F.struct(larger_first(F.unix_date("trending_day")), F.col("region"),
                     larger_first(F.unix_micros(F.col("landed_at").cast("timestamp"))),
                     larger_first(F.col("file_id")), larger_first(F.col("line_no")))
    return typed.groupBy("video_id").agg(F.min_by(F.struct(*columns), order).alias("l")).select("video_id", "l.*")


VIDEO_DAY_COLUMNS = ["video_id", "region", "trending_day", "views", "likes", "dislikes",
                     "comment_count", "title", "channel_title", "category_id", "file_id", "versions"]


def video_day_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Winning lines with all typed columns (internal input of the analytics)."""
    typed = typed_lines(lines_from_tables(spark, tables), keep=("landed_at",))
    return latest_per_video_day(typed)


def video_day_latest(spark: SparkSession, tables: str) -> DataFrame:
    """One record per video, region and trending day; corrections from later files win."""
    return video_day_rows(spark, tables).select(*VIDEO_DAY_COLUMNS)
