"""The latest line of each video carries only the columns that are used, and long texts are shuffled once."""

import datetime as dt
import random

from pyspark.sql import functions as F

from vidlake.plans.lines import latest_per_video, latest_per_video_day
from vidlake.plans.models import near_duplicate_pairs
from vidlake.plans.trending import latest_line_per_video


def typed_rows(spark):
    # Made-up typed lines with many ties on day, region and landing time.
    rng = random.Random(5)
    rows = [(f"v{rng.randrange(40)}", rng.choice(["de", "fr", "us"]), dt.date(2021, 3, rng.randrange(1, 4)), f"title {k}", f"text {k}",
             k, k, k, k, rng.randrange(6), k, dt.datetime(2021, 3, 5, rng.randrange(3))) for k in range(900)]
    return spark.createDataFrame(rows, "video_id string, region string, trending_day date, title string, description string, "
                                       "views bigint, likes bigint, dislikes bigint, comment_count bigint, file_id bigint, "
                                       "line_no int, landed_at timestamp").repartition(4)


def plan(df, capsys):
    df.explain("simple")
    return capsys.readouterr().out


def test_unused_columns_are_not_shuffled(spark, capsys):
    latest = latest_line_per_video(latest_per_video_day(typed_rows(spark)))
    text = plan(latest.select("video_id", "title"), capsys)
    aggregates = [line for line in text.splitlines() if "Aggregate" in line]
    assert aggregates and not any("description" in line for line in aggregates)


def test_one_aggregation_finds_the_same_lines(spark, capsys):
    typed = typed_rows(spark)
    columns = ["region", "title", "description"]
    once = latest_per_video(typed, columns)
    twice = latest_line_per_video(latest_per_video_day(typed)).select("video_id", *columns)
    assert plan(once, capsys).count("Exchange hashpartitioning") == 1
    assert sorted(once.collect()) == sorted(twice.collect())


def test_candidates_start_from_stored_title_words(spark, capsys):
    titles = spark.createDataFrame([("a", "one two three"), ("b", "Three two one"), ("c", "one two three four"), ("d", "x y z")],
                                   "video_id string, title string")
    found = near_duplicate_pairs(titles)
    text = plan(found, capsys)
    assert "FileScan parquet" in text and "ExistingRDD" not in text and "LocalTableScan" not in text
    assert {("a", "b", 1.0), ("a", "c", 0.75), ("b", "c", 0.75)} >= set(map(tuple, found.collect())) >= {("a", "b", 1.0)}
