"""Choosing channels to advertise with, so that few of them are seen on as many trending lists as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vidlake.functions.text import with_normalized_key
from vidlake.plans.lines import video_day_rows

PICKS = "pick int, channel_key string, new_slots bigint, filled_slots bigint, share double"


def greedy_cover(members: DataFrame, member: str, slot: list[str], k: int) -> list[tuple[str, int]]:
    """Up to ``k`` members picked one by one, each filling the most slots that earlier picks left open.

    Returns (member, newly filled slots); ties go to the smaller member. Each
    pick is one aggregation over ``members``, which should be a stored table;
    only the winner comes to the driver, and what it fills stays a table.
    """
    picks: list[tuple[str, int]] = []
    while len(picks) < k:
        filled = members.where(F.col(member).isin([m for m, _ in picks])).select(*slot).distinct()
        still_open = members.join(filled, slot, "left_anti") if picks else members
        best = (still_open.groupBy(member).agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.desc("n"), F.asc(member)).first())
        if best is None:
            break
        picks.append((best[member], best["n"]))
    return picks


def campaign_channels(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` channels that together appear in the most slots: a region's list on one day in one category."""
    rows = video_day_rows(spark, tables).where(F.col("channel_title").isNotNull())
    slot = ["region", "trending_day", "category"]
    members = (with_normalized_key(rows, "channel_title", "channel_key")
               .select("channel_key", "region", "trending_day", F.coalesce("category_id", F.lit(-1)).alias("category"))
               .distinct().checkpoint())
    slots = members.select(*slot).distinct().count()
    out, filled = [], 0
    for pick, (channel, new) in enumerate(greedy_cover(members, "channel_key", slot, k), 1):
        filled += new
        out.append((pick, channel, new, filled, filled / slots))
    return spark.createDataFrame(out, PICKS)
