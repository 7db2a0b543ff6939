"""Exact per-group quantiles without gathering a group into one task.

``percentile`` keeps every value of a group in one aggregation buffer, which
fails when one group holds a large share of the data. Here values are range
partitioned on (group, value), so a large group spreads over many sorted
partitions; each row gets its exact rank from per-partition counts (one small
row per partition and group), and only the one or two rows at the wanted
ranks are kept for the linear interpolation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from vidlake.session import ensure_checkpoint_dir


def _on(keys: Sequence[str], left: DataFrame, right: DataFrame) -> Column:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def exact_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float,
                   alias: str = "quantile", partitions: int | None = None) -> DataFrame:
    """One row per group with the ``q`` quantile of ``value`` by linear interpolation.

    Same definition as SQL ``percentile``/``quantile_cont``: position
    (n - 1) * q between the closest ranks. Nulls are ignored; a group with no
    value gets no row. The ordered values are checkpointed, so that counts and
    ranks see the same partitions. The input is read twice (range sampling,
    ordering), so pass a materialized frame when it is costly to compute.
    """
    keys = list(keys)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    ordered = (vals.repartitionByRange(n_parts, *keys, "_v")
               .sortWithinPartitions(*keys, "_v")
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    per_part = ordered.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    totals = per_part.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    pos = (totals.withColumn("_at", (F.col("_n") - 1) * F.lit(q))
           .withColumn("_lo", F.floor("_at")).withColumn("_hi", F.ceil("_at"))
           .withColumn("_frac", F.col("_at") - F.col("_lo")))
    pp = per_part.alias("pp")
    o = ordered.alias("o")
    ranked = o.join(pp, _on(["_pid"] + keys, o, pp)).select(
        *[F.col(f"o.{k}").alias(k) for k in keys], F.col("o._v").alias("_v"),
        (F.col("pp._off") + F.col("o._mid") - F.col("pp._m0")).alias("_rank"))
    r = ranked.alias("r")
    p = (pos if keys else F.broadcast(pos)).alias("p")  # without keys it is a single row
    picked = r.join(p, _on(keys, r, p)).where(
        (F.col("r._rank") == F.col("p._lo")) | (F.col("r._rank") == F.col("p._hi")))
    agg = picked.groupBy(*[F.col(f"r.{k}").alias(k) for k in keys]).agg(
        F.max(F.when(F.col("r._rank") == F.col("p._lo"), F.col("r._v"))).cast("double").alias("_vlo"),
        F.max(F.when(F.col("r._rank") == F.col("p._hi"), F.col("r._v"))).cast("double").alias("_vhi"),
        F.first("p._frac").alias("_frac"))
    return agg.select(*keys, (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias(alias))
