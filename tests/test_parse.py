"""Text-to-value parsers of statistics fields."""

import datetime as dt

from pyspark.sql import functions as F

from vidlake.functions import parse, paths
from vidlake.functions.text import normalized_key


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_trending_day(spark):
    assert one(spark, parse.trending_day("v"), "21.14.03") == dt.date(2021, 3, 14)
    assert one(spark, parse.trending_day("v"), "21.30.02") is None      # 30 February
    assert one(spark, parse.trending_day("v"), "2021-03-14") is None
    assert one(spark, parse.trending_day("v"), None) is None


def test_counters(spark):
    assert one(spark, parse.counter("v"), "1,694,620") == 1694620
    assert one(spark, parse.counter("v"), "007") == 7
    assert one(spark, parse.counter("v"), "12,34") is None
    assert one(spark, parse.counter("v"), "") is None
    assert one(spark, parse.counter("v"), "-5") is None


def test_flags_and_tags(spark):
    assert one(spark, parse.flag("v"), "True") is True
    assert one(spark, parse.flag("v"), "true") is None
    assert one(spark, parse.tag_list("v"), '"a b"|"c"|d') == ["a b", "c", "d"]
    assert one(spark, parse.tag_list("v"), "[none]") == []
    assert one(spark, parse.tag_list("v"), '""x""') == ['"x"']


def test_paths(spark):
    assert one(spark, paths.first_folder_value("v"), "region=de/DEvideos.csv") == "de"
    assert one(spark, paths.first_folder_value("v"), "unsorted/MXvideos.csv") is None
    assert one(spark, paths.first_folder_value("v"), "DEvideos.csv") is None
    assert one(spark, paths.last_named_folder("v", "region"), "backfill/2021/region=in/x.csv") == "in"
    assert one(spark, paths.decode_object_key("v"), "a%3Db+c") == "a=b c"
    assert one(spark, paths.decode_uri_path("v"), "file:/x/region=a+b%20c/f.csv") == "file:/x/region=a+b c/f.csv"


def test_normalized_key_folds_case_space_and_form(spark):
    decomposed = "Café Straße "
    assert one(spark, normalized_key(F.col("v")), decomposed) == "café strasse"


def test_exactly_one_json_object(spark):
    # Made-up documents, some of them broken on purpose.
    good = ['{}', ' {"a": [1, {"b": "}"}]}\n', '{"a": "x\\"y"}']
    bad = ['[{"a": 1}]', '{"Records": []} x{', '{"a": 1}, {"b": 2}', '{"a": 1}] x', '{"a": 1', '', '1', '"{"', "{'a': 1}", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(parse.is_json_object("t")).collect()
    assert [r[0] for r in rows] == [True] * len(good) + [False] * len(bad)
