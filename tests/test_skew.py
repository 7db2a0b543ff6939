"""A key holding a third of the rows: results stay exact and the plan combines before shuffling."""

import datetime as dt

from pyspark.sql import functions as F

from vidlake.operators.quantiles import exact_quantile
from vidlake.plans.lines import latest_per_video_day


def typed_rows(spark, n_hot=3000, n_rest=6000):
    # Made-up typed lines: one (video, region, day) repeated by many files and lines, plus ordinary keys.
    day = dt.date(2021, 3, 1)
    landed = dt.datetime(2021, 3, 2)
    rows = [("hot", "de", day, 100 + (i % 7), 1, 1, 1, "t", "c", 1, i // 100, i, landed + dt.timedelta(minutes=i // 100))
            for i in range(n_hot)]
    rows += [(f"v{i}", "fr", day, i, 1, 1, 1, "t", "c", 2, 10_000, i, landed) for i in range(n_rest)]
    schema = ("video_id string, region string, trending_day date, views bigint, likes bigint, dislikes bigint, "
              "comment_count bigint, title string, channel_title string, category_id int, file_id bigint, "
              "line_no int, landed_at timestamp")
    df = spark.createDataFrame(rows, schema).repartition(8)
    for c, t in [("published_at", "timestamp"), ("tags", "array<string>"), ("comments_disabled", "boolean"),
                 ("ratings_disabled", "boolean"), ("video_error_or_removed", "boolean"), ("description", "string")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    return df


def test_hot_key_latest_is_exact_and_combined_map_side(spark, capsys):
    out = latest_per_video_day(typed_rows(spark))
    hot = out.where("video_id = 'hot'").first()
    assert hot["file_id"] == 29 and hot["line_no"] == 2999 and hot["versions"] == 7
    assert out.count() == 6001
    out.explain()
    plan = capsys.readouterr().out
    assert "partial_max_by" in plan and "Exchange hashpartitioning" in plan


def test_exact_median_of_a_dominant_group(spark):
    df = spark.createDataFrame([("big", float(i % 1000)) for i in range(20000)] + [("small", 1.0), ("small", 3.0)],
                               "g string, v double").repartition(8)
    got = {r["g"]: r["m"] for r in exact_quantile(df, ["g"], "v", 0.5, "m").collect()}
    assert got == {"big": 499.5, "small": 2.0}
