"""Learning and similarity on trending videos with Spark ML and DataFrame operations.

They categorise videos and find what makes them popular, from the cleaned,
typed data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from vidlake.functions.text import normalized_key, with_normalized_key
from vidlake.plans.lines import latest_per_video, lines_from_tables, typed_lines, video_day_rows
from vidlake.plans.trending import latest_line_per_video, popularity_pairs
from vidlake.sources import sinks

TEST_IDS = r"^[A-M]"


def is_test(video_id: str = "video_id") -> F.Column:
    """Held-out videos: ids starting with an upper-case letter A to M."""
    return F.col(video_id).rlike(TEST_IDS)


# ---- near-duplicate titles ------------------------------------------------------

def title_words(normalized_title: F.Column) -> F.Column:
    """Word set of a normalized title (NFC, case-folded): split on white space, empty words dropped."""
    words = F.split(normalized_title, r"(?U)\s+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def minhash_bands(words: F.Column, bands: int, rows: int) -> F.Column:
    """``bands`` band signatures, each a hash of ``rows`` min-hashes of the word set."""
    def seeded(seed: int):
        return lambda w: F.xxhash64(w, F.lit(seed))

    mins = [F.array_min(F.transform(words, seeded(i))) for i in range(bands * rows)]
    return F.array(*[F.xxhash64(F.lit(b), *mins[b * rows:(b + 1) * rows]) for b in range(bands)])


def near_duplicate_pairs(titles: DataFrame, threshold: float = 0.7, bands: int = 25, rows: int = 5,
                         min_words: int = 3) -> DataFrame:
    """Pairs of distinct videos whose title word sets have Jaccard similarity >= threshold.

    Locality-sensitive hashing with banding: two sets become candidates when
    all ``rows`` min-hashes of some band agree, which happens with probability
    1 - (1 - J^rows)^bands (about 0.99 at J = 0.7 with the defaults), while
    dissimilar titles rarely share a bucket. Every candidate is then checked
    with its exact Jaccard similarity, so every reported pair is a true pair.
    Videos with identical word sets are paired directly (similarity 1).
    """
    keyed = with_normalized_key(titles, "title", "title_key")
    sets = sinks.written(keyed.select("video_id", F.array_sort(title_words(F.col("title_key"))).alias("words"))
                         .where(F.size("words") >= min_words), "title-words")
    # Identical word sets are hashed once: LSH runs on one representative per distinct set.
    groups = sinks.written(sets.groupBy("words").agg(F.min("video_id").alias("rep")), "distinct-titles")
    members = sinks.written(sets.join(groups, "words").select("video_id", "rep"), "title-members")
    # Only ids go through the buckets; the word sets join the distinct candidates afterwards.
    banded = sinks.written(groups.select("rep", F.explode(minhash_bands(F.col("words"), bands, rows)).alias("bucket")), "title-buckets")
    a, b = banded.alias("a"), banded.alias("b")
    pairs = (a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.rep") < F.col("b.rep")))
             .select(F.col("a.rep").alias("rep_a"), F.col("b.rep").alias("rep_b")).distinct())
    cand = (pairs.join(groups.select(F.col("rep").alias("rep_a"), F.col("words").alias("wa")), "rep_a")
            .join(groups.select(F.col("rep").alias("rep_b"), F.col("words").alias("wb")), "rep_b"))
    jac = (F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))).cast("double")
    similar = cand.select("rep_a", "rep_b", jac.alias("jaccard")).where(F.col("jaccard") >= threshold)
    ma, mb = members.alias("ma"), members.alias("mb")
    across = (similar.join(ma, F.col("ma.rep") == F.col("rep_a")).join(mb, F.col("mb.rep") == F.col("rep_b"))
              .select(F.least("ma.video_id", "mb.video_id").alias("video_a"),
                      F.greatest("ma.video_id", "mb.video_id").alias("video_b"), "jaccard"))
    within = (ma.join(mb, (F.col("ma.rep") == F.col("mb.rep")) & (F.col("ma.video_id") < F.col("mb.video_id")))
              .select(F.col("ma.video_id").alias("video_a"), F.col("mb.video_id").alias("video_b"),
                      F.lit(1.0).alias("jaccard")))
    return across.unionByName(within)


def near_duplicate_titles(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of different videos whose titles are nearly the same (series episodes, re-uploads)."""
    latest = latest_line_per_video(video_day_rows(spark, tables)).select("video_id", "title")
    return near_duplicate_pairs(latest.where(F.col("title").isNotNull()), threshold)


# ---- category classifier ----------------------------------------------------------

def classifier_features(videos: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")),
                       F.array_join(F.coalesce(F.col("tags"), F.array().cast("array<string>")), " "),
                       F.coalesce(F.col("description"), F.lit("")))
    channel = F.concat(F.lit("channel_"), F.regexp_replace(normalized_key("channel_title"), r"(?U)\W+", "_"))
    return videos.select("video_id", F.col("category_id").alias("actual"),
                         F.concat_ws(" ", text, channel, F.concat(F.lit("region_"), F.col("region"))).alias("text"))


def category_classifier(spark: SparkSession, tables: str, num_features: int = 1 << 12) -> DataFrame:
    """Predict each held-out video's category from its title, tags, description, channel and region.

    TF-IDF of the words (channel and region as tokens of their own) hashed
    into ``num_features`` buckets, feeding a multinomial logistic regression
    trained on the other videos. The model holds num_features x classes
    coefficients (plus the optimizer's history) on the driver, which is what
    bounds ``num_features``.
    """
    typed = typed_lines(lines_from_tables(spark, tables), keep=("landed_at",))
    videos = latest_per_video(typed, ["region", "category_id", "title", "tags", "description", "channel_title"]).where(
        F.col("category_id").isNotNull())
    # Training goes over its rows many times; they are put together once.
    data = sinks.written(classifier_features(videos), "classifier-rows").withColumn("label", F.col("actual").cast("double"))
    train, test = data.where(~is_test()), data.where(is_test())
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)[^\w]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        LogisticRegression(maxIter=20, regParam=0.002, elasticNetParam=0.0, family="multinomial"),
    ]).fit(train)
    return (model.transform(test)
            .select("video_id", F.col("prediction").cast("int").alias("predicted"), F.col("actual").cast("int")))


# ---- popularity model ---------------------------------------------------------------

NUMERIC_FEATURES = ["log_views", "log_likes", "log_dislikes", "log_comments", "days_to_trend",
                    "title_len", "tag_count", "category", "comments_off", "ratings_off", "publish_hour"]


def popularity_features(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "video_id", "region", F.col("target").alias("actual"),
        F.log1p(F.coalesce("views", F.lit(0))).alias("log_views"),
        F.log1p(F.coalesce("likes", F.lit(0))).alias("log_likes"),
        F.log1p(F.coalesce("dislikes", F.lit(0))).alias("log_dislikes"),
        F.log1p(F.coalesce("comment_count", F.lit(0))).alias("log_comments"),
        F.coalesce(F.col("days_to_trend"), F.lit(-1)).cast("double").alias("days_to_trend"),
        F.char_length(F.coalesce("title", F.lit(""))).cast("double").alias("title_len"),
        F.when(F.col("tags").isNotNull(), F.size("tags")).otherwise(0).cast("double").alias("tag_count"),
        F.coalesce(F.col("category_id"), F.lit(-1)).cast("double").alias("category"),
        F.col("comments_disabled").cast("double").alias("comments_off"),
        F.col("ratings_disabled").cast("double").alias("ratings_off"),
        F.coalesce(F.hour("published_at"), F.lit(-1)).cast("double").alias("publish_hour"))


def popularity_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict ln(1 + peak views) of each held-out (video, region) from its first trending day.

    A regularized linear regression over standardized first-day features:
    log counters (views, likes, dislikes, comments), flags, category, days to
    trend, upload hour, title length and tag count.
    """
    pairs = popularity_pairs(video_day_rows(spark, tables)).where(F.col("target").isNotNull())
    data = popularity_features(pairs).fillna(0.0, NUMERIC_FEATURES)
    train, test = data.where(~is_test()), data.where(is_test())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LinearRegression(labelCol="actual", featuresCol="features", regParam=0.01),
    ]).fit(train)
    return model.transform(test).select("video_id", "region", F.col("prediction").alias("predicted"), "actual")


# ---- video clusters ------------------------------------------------------------------

CLUSTER_FEATURES = ["log_peak_views", "like_ratio", "comments_per_view", "log_days", "regions"]


def video_clusters(spark: SparkSession, tables: str, k: int = 6) -> DataFrame:
    """Group videos by reach and engagement with k-means on standardized features.

    One row per video: its cluster and the features it was clustered on.
    """
    vdl = video_day_rows(spark, tables)
    per = vdl.groupBy("video_id").agg(
        F.max("views").alias("peak_views"), F.max("likes").alias("likes"), F.max("dislikes").alias("dislikes"),
        F.max("comment_count").alias("comments"), F.count(F.lit(1)).alias("days"),
        F.count_distinct("region").alias("regions"))
    feats = per.select(
        "video_id",
        F.log1p(F.coalesce("peak_views", F.lit(0))).alias("log_peak_views"),
        F.coalesce(F.try_divide(F.col("likes"), F.col("likes") + F.col("dislikes")), F.lit(0.5)).alias("like_ratio"),
        F.coalesce(F.try_divide(F.col("comments"), F.col("peak_views")), F.lit(0.0)).alias("comments_per_view"),
        F.log1p("days").alias("log_days"), F.col("regions").cast("double").alias("regions"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=11, maxIter=40, featuresCol="features", predictionCol="cluster"),
    ]).fit(feats)
    return model.transform(feats).select("video_id", F.col("cluster").cast("int"), *CLUSTER_FEATURES)
