"""Results that must not depend on what lands next or on how Spark plans a shuffle."""

from pyspark.sql import functions as F

from vidlake.operators.quantiles import exact_quantile


def test_median_without_shuffle_reuse(spark):
    before = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1000).select((F.col("id") % 2).alias("g"), F.col("id").alias("v"))
        got = {r["g"]: r["m"] for r in exact_quantile(rows, ["g"], "v", 0.5, "m").collect()}
        assert got == {0: 499.0, 1: 500.0}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
