"""The trending history as a reporting warehouse: one fact table and three dimensions with stable integer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vidlake.functions.text import with_normalized_key
from vidlake.plans.categories import category_dimension
from vidlake.plans.lines import video_day_rows
from vidlake.plans.trending import latest_line_per_video
from vidlake.session import scratch_folder
from vidlake.sources import fs, sinks

COUNTERS = ["views", "likes", "dislikes", "comment_count"]
FACT_GRAIN = ["region", "trending_day"]


def member_keys(members: DataFrame, natural: list[str], key: str, path: str) -> DataFrame:
    """The table at ``path`` with a positive ``key`` for each member, after adding members that have none yet.

    ``natural`` are the columns that identify a member, never null. The table
    is only appended to, so a key once given stays, and a load that stops
    halfway leaves keys that the next one finds. New keys count up from the
    largest one, task by task, without gathering the members anywhere.
    """
    spark = members.sparkSession
    fresh, largest = members.select(*natural).distinct(), 0
    if fs.exists(spark, path):
        known = spark.read.parquet(path)
        fresh = fresh.join(known, natural, "left_anti")
        largest = known.agg(F.max(key)).first()[0] or 0
    fresh.select(*natural, (F.monotonically_increasing_id() + (largest + 1)).alias(key)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def load_dimension(members: DataFrame, natural: list[str], key: str, target: str, name: str) -> DataFrame:
    """Give every member its key and replace the dimension ``name``; key 0 is the unknown member, all null.

    A member that ``members`` no longer has keeps its key and row, without attributes.
    """
    keyed = member_keys(members, natural, key, f"{target}/{name}_keys").join(members, natural, "left")
    unknown = members.sparkSession.range(1).select(
        *[F.lit(0).cast("long").alias(c) if c == key else F.lit(None).cast(keyed.schema[c].dataType).alias(c)
          for c in keyed.columns])
    sinks.replace(keyed.unionByName(unknown), f"{target}/{name}")
    return members.sparkSession.read.parquet(f"{target}/{name}")


def load_warehouse(days: DataFrame, categories: DataFrame, target: str) -> None:
    """Load the latest version of each video's trending days into the tables ``video``, ``channel``, ``category``, ``fact``.

    Dimensions come first, so every key in the facts has its row. A null
    channel, and a category that the region's own country does not have, get
    key 0.
    """
    facts = with_normalized_key(days, "channel_title", "channel_key").withColumn("country", F.lower("region"))
    titles = latest_line_per_video(days.select("video_id", "region", "trending_day", "title"))
    videos = load_dimension(titles.select("video_id", F.col("title").alias("video_title")),
                            ["video_id"], "video_sk", target, "video")
    channels = load_dimension(facts.select("channel_key").where("channel_key is not null").distinct(),
                              ["channel_key"], "channel_sk", target, "channel")
    kinds = load_dimension(categories.select("country", F.col("id_value").alias("category_id"),
                                             F.col("title").alias("category_title")),
                           ["country", "category_id"], "category_sk", target, "category")
    keyed = (facts.join(videos.select("video_id", "video_sk"), "video_id")
             .join(channels.select("channel_key", "channel_sk"), "channel_key", "left")
             .join(kinds.select("country", "category_id", "category_sk"), ["country", "category_id"], "left"))
    known = [F.coalesce(k, F.lit(0)).alias(k) for k in ("channel_sk", "category_sk")]
    sinks.replace(keyed.select(*FACT_GRAIN, "video_sk", *known, *COUNTERS), f"{target}/fact")


def reporting_warehouse(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Load the warehouse at ``target`` (by default a new folder) and return the facts joined to their dimensions."""
    target = target or scratch_folder(spark, "warehouse")
    load_warehouse(video_day_rows(spark, tables), category_dimension(spark, tables), target)
    facts, videos, channels, categories = (spark.read.parquet(f"{target}/{t}") for t in ("fact", "video", "channel", "category"))
    return (facts.join(videos, "video_sk").join(channels, "channel_sk").join(categories, "category_sk")
            .select("video_id", *FACT_GRAIN, "video_sk", "channel_sk", "category_sk", "video_title", "channel_key",
                    "category_title", *COUNTERS))
