"""Rows that travel as compressed batches arrive unchanged, and in a fraction of their size."""

import datetime as dt

from pyspark.sql import functions as F

from vidlake.operators.packing import brought_together


def test_rows_arrive_as_they_were(spark):
    rows = [("de", None, 1, dt.date(2024, 1, 1)), (None, "", 2, None), ("de", "x,\n\"y\"", 3, None),
            (None, "é", 4, None), ("fr", "z", None, None), ("de", None, 1, dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "region string, `a.b` string, n int, day date")
    for keys in (["region"], ["a.b", "n"]):
        moved = brought_together(df, keys)
        assert moved.schema == df.schema
        assert sorted(map(tuple, moved.collect()), key=str) == sorted(rows, key=str)
    assert brought_together(df.limit(0), ["region"]).collect() == []


def test_repeated_texts_are_shuffled_once_per_batch(spark):
    # Made-up lines whose long text repeats, as descriptions do from day to day.
    df = spark.range(20000).select((F.col("id") % 3).alias("region"), F.sha2((F.col("id") % 50).cast("string"), 512).alias("text"))
    sent = []

    def deal(packed, key):
        sent.append(packed.agg(F.count("rows"), F.sum(F.length("rows"))).first())
        return packed.repartition(4, key)

    assert brought_together(df, ["region"], deal).exceptAll(df).count() == 0
    assert sent[0][0] < 100 and sent[0][1] < 20000 * 128 / 10
    placed = brought_together(df, ["region"], deal).select("region", F.spark_partition_id().alias("p")).distinct()
    assert placed.count() == 3
