"""Analytics over the latest version of each video's trending day.

Every query starts from the winning lines of ``video_day_latest`` (or the
typed lines for the approximate ones) and is a declarative DataFrame plan.
Windows are only partitioned by a video's own (video_id, region) history or by
one region's day, both bounded by the length of a trending list; anything
keyed by region, channel or category uses aggregations with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vidlake.functions.text import normalized_key, with_normalized_key
from vidlake.layout import REGION_CODES
from vidlake.operators.quantiles import exact_quantile
from vidlake.plans.lines import lines_from_tables, typed_lines, video_day_rows
from vidlake.sources.tables import read_table


def _week_start(day) -> F.Column:
    return F.date_trunc("week", day).cast("date")


def first_days(vdl: DataFrame) -> DataFrame:
    """Per (video_id, region): its first trending day."""
    return vdl.groupBy("video_id", "region").agg(F.min("trending_day").alias("first_day"))


def latest_line_per_video(vdl: DataFrame) -> DataFrame:
    """Per video_id: its latest winning line (latest day; ties go to the smallest region)."""
    newest_first = F.struct(F.datediff(F.lit("1970-01-01"), "trending_day"), F.col("region"))
    # One aggregate for each column, so that the planner drops those a query does not use before the shuffle.
    winner = [F.min_by(c, newest_first).alias(c) for c in vdl.columns if c != "video_id"]
    return vdl.groupBy("video_id").agg(*winner).select(*vdl.columns)


# ---- counts and approximations -------------------------------------------------

def approx_distinct_videos(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Distinct videos per region and month by HyperLogLog++, with exact line counts."""
    typed = typed_lines(lines_from_tables(spark, tables))
    return (typed.groupBy("region", F.trunc("trending_day", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("video_id", rsd).cast("bigint").alias("est_videos")))


def approx_view_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of daily views per category from a quantile sketch."""
    vdl = video_day_rows(spark, tables).where(F.col("views").isNotNull())
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (vdl.groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("category_id", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_top_channels(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Channels holding at least ``share`` of all lines, counted in one pass over the lines.

    The lines are read once and combined map-side into one count per channel
    key; only that per-channel table is checkpointed and scanned again for the
    total, so the raw lines are never scanned twice.
    """
    rows = read_table(spark, tables, "trending_rows").where(F.col("channel_title").isNotNull())
    per_raw = rows.groupBy("channel_title").agg(F.count(F.lit(1)).alias("c"))
    per_key = (per_raw.groupBy(normalized_key("channel_title").alias("channel_key"))
               .agg(F.sum("c").alias("est_lines"))).checkpoint()
    total = per_key.agg(F.sum("est_lines")).first()[0] or 0
    return per_key.where(F.col("est_lines") >= F.lit(share * total))


# ---- per-video histories ---------------------------------------------------------

def trending_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Maximal runs of consecutive trending days per (video_id, region)."""
    vdl = video_day_rows(spark, tables).select("video_id", "region", "trending_day")
    w = Window.partitionBy("video_id", "region").orderBy("trending_day")
    islands = vdl.withColumn("grp", F.date_sub("trending_day", F.row_number().over(w)))
    return (islands.groupBy("video_id", "region", "grp")
            .agg(F.min("trending_day").alias("streak_start"), F.max("trending_day").alias("streak_end"))
            .select("video_id", "region", "streak_start", "streak_end",
                    (F.datediff("streak_end", "streak_start") + 1).alias("days")))


def video_trending_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Each video's trending life across regions."""
    vdl = video_day_rows(spark, tables)
    return vdl.groupBy("video_id").agg(
        F.count_distinct("region").cast("int").alias("regions"),
        F.array_sort(F.collect_set("region")).alias("region_list"),
        F.count_distinct("trending_day").cast("int").alias("trending_days"),
        F.min("trending_day").alias("first_day"),
        F.max("trending_day").alias("last_day"),
        F.max("views").alias("peak_views"),
        F.count(F.lit(1)).alias("region_days"))


def daily_view_gain(spark: SparkSession, tables: str) -> DataFrame:
    """Views gained since the previous trending day of the same video in the same region."""
    vdl = video_day_rows(spark, tables).select("video_id", "region", "trending_day", "views")
    w = Window.partitionBy("video_id", "region").orderBy("trending_day")
    prev_day = F.lag("trending_day").over(w)
    prev_views = F.lag("views").over(w)
    return vdl.select("video_id", "region", "trending_day", "views",
                      prev_day.alias("prev_day"),
                      F.datediff("trending_day", prev_day).alias("days_since_prev"),
                      (F.col("views") - prev_views).alias("view_gain"))


def top_videos_per_region_day(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k most-viewed videos of each region and day (ties by video_id)."""
    vdl = video_day_rows(spark, tables).where(F.col("views").isNotNull())
    w = Window.partitionBy("region", "trending_day").orderBy(F.col("views").desc(), F.col("video_id").asc())
    return (vdl.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("region", "trending_day", F.col("rank").cast("int"), "video_id", "views", "title"))


def category_share_daily(spark: SparkSession, tables: str) -> DataFrame:
    """How each region's daily trending list divides among categories."""
    vdl = video_day_rows(spark, tables)
    per_cat = vdl.groupBy("region", "trending_day", "category_id").agg(
        F.count_distinct("video_id").alias("videos"))
    per_day = vdl.groupBy("region", "trending_day").agg(F.count_distinct("video_id").alias("day_videos"))
    return (per_cat.join(per_day, ["region", "trending_day"])
            .select("region", "trending_day", "category_id", "videos",
                    (F.col("videos") / F.col("day_videos")).alias("share")))


def channel_leaderboard(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Top channels per region by distinct trending videos."""
    vdl = video_day_rows(spark, tables).where(F.col("channel_title").isNotNull())
    keyed = with_normalized_key(vdl, "channel_title", "channel_key")
    per = keyed.groupBy("region", "channel_key").agg(
        F.count_distinct("video_id").alias("videos"), F.count(F.lit(1)).alias("video_days"))
    w = Window.partitionBy("region").orderBy(F.col("videos").desc(), F.col("video_days").desc(),
                                             F.col("channel_key").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("region", F.col("rank").cast("int"), "channel_key", "videos", "video_days"))


def engagement_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Like ratio and comments per thousand views by region and category."""
    vdl = video_day_rows(spark, tables)
    rated = (F.col("ratings_disabled") == F.lit(False)) & ((F.col("likes") + F.col("dislikes")) > 0)
    commented = ((F.col("comments_disabled") == F.lit(False)) & F.col("comment_count").isNotNull()
                 & (F.col("views") > 0))
    return vdl.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(F.when(rated, F.col("likes"))) /
         F.sum(F.when(rated, F.col("likes") + F.col("dislikes")))).alias("like_ratio"),
        (F.lit(1000.0) * F.sum(F.when(commented, F.col("comment_count"))) /
         F.sum(F.when(commented, F.col("views")))).alias("comments_per_1k"))


def time_to_trend_rows(vdl: DataFrame) -> DataFrame:
    per = vdl.groupBy("video_id", "region").agg(
        F.min("trending_day").alias("first_day"),
        F.min_by("published_at", "trending_day").alias("published_at"))
    return (per.where(F.col("published_at").isNotNull())
            .select("video_id", "region", "first_day", "published_at",
                    F.to_date("published_at").alias("publish_day"))
            .withColumn("days_to_trend", F.datediff("first_day", "publish_day")))


def time_to_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Days from upload to the first day on each region's trending list."""
    return time_to_trend_rows(video_day_rows(spark, tables))


def cross_region_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Where multi-region videos started trending and how long the spread took."""
    firsts = first_days(video_day_rows(spark, tables))
    per = firsts.groupBy("video_id").agg(
        F.count(F.lit(1)).cast("int").alias("regions"),
        F.array_sort(F.collect_list(F.struct("first_day", "region"))).alias("order"),
        F.max("first_day").alias("last_first"))
    return (per.where(F.col("regions") >= 2)
            .select("video_id", "regions",
                    F.col("order")[0]["region"].alias("origin_region"),
                    F.col("order")[0]["first_day"].alias("origin_day"),
                    F.datediff("last_first", F.col("order")[0]["first_day"]).alias("spread_days"),
                    F.transform(F.slice("order", F.lit(2), F.size("order")), lambda s: s["region"]).alias("later_regions")))


def disabled_features_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Reach of videos with comments or ratings disabled against the rest."""
    vdl = video_day_rows(spark, tables)
    pairs = vdl.groupBy("video_id", "region").agg(
        F.max_by(F.struct("comments_disabled", "ratings_disabled"), "trending_day").alias("f"),
        F.max("views").alias("peak_views"),
        F.count(F.lit(1)).alias("days"))
    # One row per (video, region): materialized once, read by the counts and the exact median.
    pairs = pairs.select("f.comments_disabled", "f.ratings_disabled", "peak_views", "days").checkpoint()
    keys = ["comments_disabled", "ratings_disabled"]
    base = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("pairs"), F.avg("days").alias("avg_days"))
    med = exact_quantile(pairs, keys, "peak_views", 0.5, "median_peak_views")
    return (base.join(med, keys, "left")
            .select(*keys, "pairs", "median_peak_views", "avg_days"))


def publish_hour_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Weekday and hour of upload of the videos reaching each region's list."""
    ttt = time_to_trend_rows(video_day_rows(spark, tables))
    slots = ttt.select("region",
                       (F.weekday("published_at") + 1).alias("weekday"),
                       F.hour("published_at").alias("hour"), "days_to_trend").checkpoint()
    keys = ["region", "weekday", "hour"]
    base = slots.groupBy(*keys).agg(F.count(F.lit(1)).alias("videos"))
    med = exact_quantile(slots, keys, "days_to_trend", 0.5, "median_days_to_trend")
    return base.join(med, keys, "left").select(
        "region", F.col("weekday").cast("int"), F.col("hour").cast("int"), "videos", "median_days_to_trend")


def region_category_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Video-days by region, category and week with every subtotal."""
    vdl = video_day_rows(spark, tables).withColumn("week_start", _week_start("trending_day"))
    return vdl.cube("region", "category_id", "week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"))


def daily_rank_movement(spark: SparkSession, tables: str) -> DataFrame:
    """Daily view rank within a region and its move since the video's previous trending day."""
    vdl = (video_day_rows(spark, tables).where(F.col("views").isNotNull())
           .select("video_id", "region", "trending_day", "views"))
    by_day = Window.partitionBy("region", "trending_day").orderBy(F.col("views").desc())
    ranked = vdl.withColumn("rank", F.rank().over(by_day).cast("int"))
    by_video = Window.partitionBy("video_id", "region").orderBy("trending_day")
    prev = F.lag("rank").over(by_video)
    return ranked.select("video_id", "region", "trending_day", "views", "rank",
                         prev.alias("prev_rank"), (prev - F.col("rank")).alias("rank_change"))


def video_region_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Each video's peak views per region, one column per region code."""
    vdl = video_day_rows(spark, tables).where(F.col("region").isin(REGION_CODES))
    return vdl.groupBy("video_id").pivot("region", REGION_CODES).agg(F.max("views"))


def description_link_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Outside web hosts linked from trending descriptions, per region."""
    vdl = video_day_rows(spark, tables).where(F.col("description").isNotNull())
    texts = vdl.select("video_id", "region", "description").distinct()
    hosts = texts.select("video_id", "region", F.explode(
        F.regexp_extract_all("description", F.lit(r"(?i)https?://([A-Za-z0-9.-]*)"), 1)).alias("h"))
    clean = hosts.select("video_id", "region",
                         F.regexp_replace(F.lower("h"), r"\.+$", "").alias("host")).where(F.col("host") != "")
    return clean.groupBy("region", "host").agg(
        F.count_distinct("video_id").alias("videos"), F.count(F.lit(1)).alias("links"))


def removed_videos(spark: SparkSession, tables: str) -> DataFrame:
    """Videos flagged removed or in error while trending, and their days on the list afterwards."""
    vdl = video_day_rows(spark, tables)
    flagged = F.col("video_error_or_removed") == F.lit(True)
    per = vdl.groupBy("video_id", "region").agg(
        F.min(F.when(flagged, F.col("trending_day"))).alias("first_flag_day"),
        F.count(F.when(flagged, F.lit(1))).cast("int").alias("flagged_days"),
        F.max("trending_day").alias("last_day"),
        F.collect_list("trending_day").alias("days"))
    return (per.where(F.col("first_flag_day").isNotNull())
            .select("video_id", "region", "first_flag_day", "flagged_days",
                    F.size(F.filter("days", lambda d: d > F.col("first_flag_day"))).alias("days_after"),
                    "last_day"))


def weekly_new_videos(spark: SparkSession, tables: str) -> DataFrame:
    """Videos new to each region's list per week, with empty weeks and a running total."""
    vdl = video_day_rows(spark, tables)
    vdl_weeks = vdl.select("region", _week_start("trending_day").alias("week_start"))
    span = vdl_weeks.groupBy("region").agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = span.select("region", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    new = (first_days(vdl).groupBy("region", _week_start("first_day").alias("week_start"))
           .agg(F.count(F.lit(1)).alias("new_videos")))
    filled = weeks.join(new, ["region", "week_start"], "left").fillna(0, ["new_videos"])
    w = Window.partitionBy("region").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("region", "week_start", "new_videos",
                         F.sum("new_videos").over(w).alias("cumulative_videos"))


def retention_curve(spark: SparkSession, tables: str, max_k: int = 14) -> DataFrame:
    """Share of (video, region) pairs still trending k days after their first day, by category."""
    vdl = video_day_rows(spark, tables).select("video_id", "region", "trending_day", "category_id")
    firsts = vdl.groupBy("video_id", "region").agg(
        F.min("trending_day").alias("f"), F.min_by("category_id", "trending_day").alias("cat"))
    days = (vdl.join(firsts, ["video_id", "region"])
            .select("cat", F.datediff("trending_day", "f").alias("k"))
            .where((F.col("k") >= 0) & (F.col("k") <= max_k)))
    still = days.groupBy("cat", "k").agg(F.count(F.lit(1)).alias("still"))
    pairs = firsts.groupBy("cat").agg(F.count(F.lit(1)).alias("pairs"))
    grid = pairs.select("cat", "pairs", F.explode(F.sequence(F.lit(0), F.lit(max_k))).alias("k"))
    out = grid.join(still, ["cat", "k"], "left").fillna(0, ["still"])
    return out.select(F.col("cat").alias("category_id"), F.col("k").cast("int"), "pairs", "still",
                      (F.col("still") / F.col("pairs")).alias("share"))


def channel_category_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Which categories each channel's trending videos fall in and its main-category share."""
    latest = latest_line_per_video(video_day_rows(spark, tables)).where(F.col("channel_title").isNotNull())
    vids = with_normalized_key(latest, "channel_title", "channel_key").select("video_id", "channel_key", "category_id")
    per_cat = vids.groupBy("channel_key", "category_id").agg(F.count(F.lit(1)).alias("n"))
    top_order = F.struct(F.col("n"), F.lit(0) - F.coalesce(F.col("category_id"), F.lit(-1)))
    return (per_cat.groupBy("channel_key").agg(
        F.sum("n").alias("videos"),
        F.count("category_id").cast("int").alias("categories"),
        F.max_by("category_id", top_order).alias("top_category_id"),
        F.max("n").alias("top_n"))
        .select("channel_key", "videos", "categories", "top_category_id",
                (F.col("top_n") / F.col("videos")).alias("top_share")))


def popularity_pairs(vdl: DataFrame) -> DataFrame:
    """Per (video_id, region): peak views target and first-day features."""
    first = F.min_by(F.struct("likes", "comment_count", "title", "tags", "category_id", "published_at",
                              "views", "dislikes", "comments_disabled", "ratings_disabled",
                              "channel_title"), "trending_day")
    per = vdl.groupBy("video_id", "region").agg(
        F.max("views").alias("peak_views"), F.min("trending_day").alias("first_day"),
        first.alias("f"), F.count(F.lit(1)).alias("days"))
    return per.select(
        "video_id", "region", "first_day", "days", F.col("f.*"),
        F.log1p("peak_views").alias("target"),
        F.datediff("first_day", F.to_date("f.published_at")).alias("days_to_trend"))


def popularity_features(vdl: DataFrame) -> DataFrame:
    """Per (video_id, region) without nulls: the popularity target, five first-day features, region and category."""
    from vidlake.functions.text import nfc
    return popularity_pairs(vdl).select(
        "region", "category_id", "target",
        F.log1p("likes").alias("likes_1"), F.log1p("comment_count").alias("comments_1"),
        F.col("days_to_trend").cast("double").alias("days_to_trend"),
        F.char_length(nfc("title")).cast("double").alias("title_len"),
        F.when(F.col("tags").isNotNull(), F.size("tags")).cast("double").alias("tag_count")).dropna()


def popularity_factors(spark: SparkSession, tables: str) -> DataFrame:
    """Per category, correlation of peak views with early engagement, speed, title length, tag count."""
    complete = popularity_features(video_day_rows(spark, tables))
    n = F.count(F.lit(1))

    def corr(c: str) -> F.Column:
        # Pearson's r; null (not an error) when a variance is zero.
        r = F.try_divide(F.covar_samp("target", c), F.stddev_samp("target") * F.stddev_samp(c))
        return F.when(n >= 3, r)
    return complete.groupBy("category_id").agg(
        n.alias("n"), corr("likes_1").alias("corr_likes"), corr("comments_1").alias("corr_comments"),
        corr("days_to_trend").alias("corr_days_to_trend"), corr("title_len").alias("corr_title_len"),
        corr("tag_count").alias("corr_tag_count"))


def channel_growth_weekly(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct trending videos per channel, region and week, with the change from its previous week.

    ``prev_videos`` is the channel's count in the calendar week before (0 when
    it had none), so rising and fading channels stand out.
    """
    vdl = video_day_rows(spark, tables).where(F.col("channel_title").isNotNull())
    weekly = (with_normalized_key(vdl, "channel_title", "channel_key")
              .select("region", "channel_key", _week_start("trending_day").alias("week_start"), "video_id")
              .groupBy("region", "channel_key", "week_start")
              .agg(F.count_distinct("video_id").alias("videos")))
    prev = weekly.select("region", "channel_key", F.date_add("week_start", 7).alias("week_start"),
                         F.col("videos").alias("prev_videos"))
    return (weekly.join(prev, ["region", "channel_key", "week_start"], "left").fillna(0, ["prev_videos"])
            .select("region", "channel_key", "week_start", "videos", "prev_videos",
                    (F.col("videos") - F.col("prev_videos")).alias("change")))


def category_region_affinity(spark: SparkSession, tables: str) -> DataFrame:
    """How much more (or less) a category trends in a region than across all regions.

    share_in_region is the category's share of the region's distinct videos,
    share_overall its share of all distinct (video, region) pairs; lift is
    their ratio.
    """
    pairs = video_day_rows(spark, tables).select("video_id", "region", "category_id").distinct()
    per = pairs.groupBy("region", "category_id").agg(F.count(F.lit(1)).alias("videos"))
    # One row per region: the grand total is a window over this small table, not a cross join.
    region_tot = (pairs.groupBy("region").agg(F.count(F.lit(1)).alias("region_videos"))
                  .withColumn("all_videos", F.sum("region_videos").over(Window.partitionBy())))
    cat_tot = pairs.groupBy("category_id").agg(F.count(F.lit(1)).alias("category_videos"))
    out = per.join(region_tot, "region").join(cat_tot, "category_id")
    return out.select(
        "region", "category_id", "videos",
        (F.col("videos") / F.col("region_videos")).alias("share_in_region"),
        (F.col("category_videos") / F.col("all_videos")).alias("share_overall"),
        ((F.col("videos") / F.col("region_videos")) /
         (F.col("category_videos") / F.col("all_videos"))).alias("lift"))


# Writing systems told apart in titles, as Java regular-expression script classes.
SCRIPTS = {
    "latin": r"\p{IsLatin}", "cyrillic": r"\p{IsCyrillic}", "devanagari": r"\p{IsDevanagari}",
    "hangul": r"\p{IsHangul}", "kana": r"[\p{IsHiragana}\p{IsKatakana}]", "han": r"\p{IsHan}",
}


def title_script_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Share of trending videos per title writing system, by region and month.

    A title's script is the one with most letters in it (ties: the first in
    SCRIPTS order); titles without letters of these scripts count as 'other'.
    Each (video, region, month) counts once, with its latest title that month.
    """
    vdl = video_day_rows(spark, tables).where(F.col("title").isNotNull())
    latest = (vdl.groupBy("video_id", "region", F.trunc("trending_day", "month").alias("month"))
              .agg(F.max_by("title", "trending_day").alias("title")))
    counts = [F.regexp_count("title", F.lit(p)).alias(n) for n, p in SCRIPTS.items()]
    scored = latest.select("region", "month", *counts)
    best = F.greatest(*[F.struct(F.col(n).alias("c"), F.lit(-i).alias("o"), F.lit(n).alias("s"))
                        for i, n in enumerate(SCRIPTS)])
    labelled = scored.select("region", "month",
                             F.when(best["c"] > 0, best["s"]).otherwise(F.lit("other")).alias("script"))
    per = labelled.groupBy("region", "month", "script").agg(F.count(F.lit(1)).alias("videos"))
    tot = labelled.groupBy("region", "month").agg(F.count(F.lit(1)).alias("all_videos"))
    return per.join(tot, ["region", "month"]).select(
        "region", "month", "script", "videos", (F.col("videos") / F.col("all_videos")).alias("share"))


def trending_to_peak_days(spark: SparkSession, tables: str) -> DataFrame:
    """How fast attention peaks: days from a video's first trending day to its peak-views day, per region.

    The peak day is the day of the largest non-null views (ties: the earliest
    such day); pairs whose views are all null are left out.
    """
    vdl = video_day_rows(spark, tables).select("video_id", "region", "trending_day", "views")
    per = vdl.groupBy("video_id", "region").agg(
        F.min("trending_day").alias("first_day"),
        # Largest views first, then the earliest day (later days rank lower).
        F.max_by(F.struct("views", "trending_day"),
                 F.struct("views", F.datediff(F.lit("1970-01-01"), "trending_day"))).alias("peak"))
    return (per.where(F.col("peak.views").isNotNull())
            .select("video_id", "region", "first_day", F.col("peak.trending_day").alias("peak_day"),
                    F.col("peak.views").alias("peak_views"),
                    F.datediff("peak.trending_day", "first_day").alias("days_to_peak")))
