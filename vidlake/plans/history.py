"""What was valid when: dated versions of video metadata, and days whose trending list never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vidlake.functions.parse import trending_day
from vidlake.functions.text import trimmed
from vidlake.plans.lines import lines_from_tables, video_day_rows
from vidlake.session import ensure_checkpoint_dir

STATE = ["title", "channel_title", "category_id"]


def metadata_versions(days: DataFrame) -> DataFrame:
    """Dated versions of each video's title, channel and category, from rows of (video_id, region, trending_day, state).

    On a day with several regions the smallest one counts. A null is no
    change: it keeps the latest earlier value. Each version lasts until the next
    one begins, the last is open; a state that returns is a new version.
    """
    per_day = (days.groupBy("video_id", "trending_day").agg(F.min_by(F.struct(*STATE), "region").alias("s"))
               .select("video_id", "trending_day", trimmed("s.title").alias("title"),
                       trimmed("s.channel_title").alias("channel_title"), "s.category_id"))
    # A video's days are as many as its days on trending lists.
    by_day = Window.partitionBy("video_id").orderBy("trending_day")
    carried = per_day.select("video_id", "trending_day",
                             F.struct(*[F.last(c, ignorenulls=True).over(by_day).alias(c) for c in STATE]).alias("state"))
    changed = F.when(F.lag("state").over(by_day).eqNullSafe(F.col("state")), 0).otherwise(1)
    firsts = carried.withColumn("changed", changed).where("changed = 1")
    return firsts.select("video_id", F.row_number().over(by_day).alias("version"), F.col("trending_day").alias("valid_from"),
                         F.date_sub(F.lead("trending_day").over(by_day), 1).alias("valid_to"), "state.*")


def video_metadata_history(spark: SparkSession, tables: str) -> DataFrame:
    """Title, channel and category of each video as dated versions, so that reports can use what was valid on a day."""
    return metadata_versions(video_day_rows(spark, tables))


def day_gaps(days: DataFrame) -> DataFrame:
    """For each region the runs of days without a row, within the days that all regions together span.

    ``days`` has region and day, repeated as often as lines have them; only one
    row for each region and day is sorted.
    """
    ensure_checkpoint_dir(days.sparkSession)
    present = days.distinct().checkpoint()
    span = present.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    # A mark on the day before the first and one on the day after the last show the gaps at both ends.
    marks = present.select("region").distinct().select(
        "region", F.explode(F.array(F.date_sub(F.lit(span["first"]).cast("date"), 1),
                                    F.date_add(F.lit(span["last"]).cast("date"), 1))).alias("day"))
    before = F.lag("day").over(Window.partitionBy("region").orderBy("day"))
    return (present.unionByName(marks).withColumn("before", before).where(F.datediff("day", "before") > 1)
            .select("region", F.date_add("before", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"),
                    (F.datediff("day", "before") - 1).alias("days")))


def missing_region_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days for which a region's trending list never arrived, so that the missing files can be requested again."""
    days = lines_from_tables(spark, tables).select(F.lower("region").alias("region"), trending_day("trending_date").alias("day"))
    return day_gaps(days.where("region IS NOT NULL AND day IS NOT NULL"))
