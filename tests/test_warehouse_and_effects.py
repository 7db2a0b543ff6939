"""Stable warehouse keys and held-equal effects, on rows made up for the test."""

import datetime as dt

import numpy as np
import pytest

from vidlake.plans.effects import linear_effects
from vidlake.plans.warehouse import load_warehouse

DAYS = ("video_id string, region string, trending_day date, title string, channel_title string, category_id int, "
        "views long, likes long, dislikes long, comment_count long")
CATEGORIES = "country string, id_value int, title string"


def test_keys_stay_when_new_rows_land(spark, tmp_path):
    def day(k):
        return dt.date(2021, 1, k)

    old = [("a", "DE", day(1), "A1", " Chan", 1, 1, 2, 3, None), ("a", "fr", day(2), "A2", "CHAN", 1, 5, 2, 3, 4),
           ("b", "de", day(1), None, None, 9, None, 2, 3, 4)]
    new = old + [("a", "de", day(2), "A3", "other", None, 1, 1, 1, 1), ("c", "fr", day(1), "C", "chan", 2, 1, 1, 1, 1)]
    categories = spark.createDataFrame([("de", 1, "Film"), ("fr", 2, None)], CATEGORIES)
    seen = []
    for rows in (old, new, new):
        load_warehouse(spark.createDataFrame(rows, DAYS), categories, str(tmp_path))
        tables = {t: spark.read.parquet(str(tmp_path / t)) for t in ("fact", "video", "channel", "category")}
        facts = tables["fact"]
        for name in ("video", "channel", "category"):
            key = f"{name}_sk"
            keys = [r[0] for r in tables[name].select(key).collect()]
            assert len(keys) == len(set(keys)) and min(keys) == 0
            assert facts.join(tables[name], key, "left_anti").isEmpty()
        assert facts.count() == len(rows)
        seen.append({r["video_id"]: (r["video_sk"], r["video_title"]) for r in tables["video"].where("video_sk > 0").collect()})
        unknown = {(r["region"], r["trending_day"].day, r["channel_sk"] == 0, r["category_sk"] == 0) for r in facts.collect()}
        assert {("DE", 1, False, False), ("fr", 2, False, True), ("de", 1, True, True)} <= unknown
        assert tables["channel"].count() == (2 if rows is old else 3)
    assert all(seen[1][v][0] == key for v, (key, _) in seen[0].items()) and seen[1] == seen[2]
    assert seen[0]["a"][1] == "A2" and seen[1]["a"][1] == "A3"


def test_effects_equal_least_squares_with_dummies(spark):
    rng = np.random.default_rng(5)
    n = 400
    x = rng.normal(size=(n, 3)) * [1, 50, 0.1] + [5, 1000, 0]
    region, category = rng.integers(0, 4, n), rng.integers(0, 6, n)
    y = x @ [2, -0.01, 3] + region * 1.5 - category + rng.normal(size=n)
    rows = [(f"r{r}", int(c), *map(float, v), float(2 * v[2] + r), 7.0, float(t)) for r, c, v, t in zip(region, category, x, y)]
    table = spark.createDataFrame(rows, "region string, category int, a double, b double, c double, twin double, flat double, y double")
    design = np.column_stack([x, *(region == k for k in range(4)), *(category == k for k in range(6))]).astype(float)
    beta, _, rank, _ = np.linalg.lstsq(design, y, rcond=None)
    variance = ((y - design @ beta) ** 2).sum() / (n - rank)
    errors = np.sqrt(variance * np.diag(np.linalg.pinv(design.T @ design)))
    got = linear_effects(table, "y", ["a", "b", "c", "flat"], ["region", "category"])
    for k, (_, count, coefficient, error) in enumerate(got[:3]):
        assert count == n and coefficient == pytest.approx(beta[k], rel=1e-6) and error == pytest.approx(errors[k], rel=1e-6)
    assert got[3] == ("flat", n, None, None)
    twins = {r[0]: r[2] for r in linear_effects(table, "y", ["a", "c", "twin"], ["region", "category"])}
    assert twins["c"] is None and twins["twin"] is None and twins["a"] is not None
    assert linear_effects(table.where("false"), "y", ["a"], ["region", "category"]) == [("a", 0, None, None)]
    assert linear_effects(table.limit(1), "y", ["a"], ["region", "category"]) == [("a", 1, None, None)]
