"""How much each factor adds to a video's popularity while the others are held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from vidlake.plans.lines import video_day_rows
from vidlake.plans.trending import popularity_features
from vidlake.sources import sinks

FACTORS = ["likes_1", "comments_1", "days_to_trend", "title_len", "tag_count"]
EFFECTS = "factor string, n bigint, coefficient double, std_error double"
TINY = 1e-9  # share of a factor's spread below which it counts as explained by the others


def linear_effects(rows: DataFrame, target: str, factors: list[str], groups: list[str]) -> list[tuple]:
    """Least squares of ``target`` on ``factors`` with an additive effect for each value of the two ``groups``.

    Returns (factor, n, coefficient, standard error). Spark sums products of
    the centred numbers for each pair of group values; only these sums, one row
    for each pair that occurs, reach the driver. The groups must therefore be
    short lists of codes, such as regions and categories. There the group
    effects are taken out first, which leaves a small system for the factors.
    """
    names = [*factors, target]
    first = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in names], *[F.stddev_pop(c) for c in names]).first()
    n, means, spreads = first[0], first[1:1 + len(names)], first[1 + len(names):]
    if not n:
        return [(f, 0, None, None) for f in factors]
    scale = np.array([s if s > TINY * max(1.0, abs(m)) else 0.0 for s, m in zip(spreads, means)])
    z = [(F.col(c) - m) / s if s else F.lit(0.0) for c, m, s in zip(names, means, scale.tolist())]
    pairs = [(i, j) for i in range(len(z)) for j in range(i, len(z))]
    cells = rows.groupBy(*groups).agg(F.count(F.lit(1)), *[F.sum(x) for x in z], *[F.sum(z[i] * z[j]) for i, j in pairs]).collect()

    places = {key: k for k, key in enumerate(sorted({(g, c[g]) for c in cells for g in range(len(groups))}))}
    design = np.zeros((len(cells), len(places)))
    for row, cell in zip(design, cells):
        row[[places[g, cell[g]] for g in range(len(groups))]] = 1
    sums = np.array([c[len(groups):] for c in cells], float)
    counts, linear = sums[:, 0], sums[:, 1:1 + len(z)]
    products = np.zeros((len(z), len(z)))
    for (i, j), value in zip(pairs, sums[:, 1 + len(z):].sum(axis=0)):
        products[i, j] = products[j, i] = value
    weighted = design * np.sqrt(counts)[:, None]
    effects, _, group_rank, _ = np.linalg.lstsq(weighted, linear / np.sqrt(counts)[:, None], rcond=None)
    left = products - linear.T @ design @ effects

    x, xy = left[:-1, :-1], left[:-1, -1]
    size, axes = np.linalg.eigh((x + x.T) / 2)
    used = size > TINY * n
    inverse = axes[:, used] / size[used] @ axes[:, used].T
    slope = inverse @ xy
    free = n - group_rank - used.sum()
    variance = max(0.0, left[-1, -1] - slope @ xy) / free if free > 0 else None
    out = []
    for k, factor in enumerate(factors):
        if not scale[k] or np.abs(axes[k, ~used]).max(initial=0) > 1e-6:
            out.append((factor, n, None, None))
            continue
        unit = float(scale[-1] / scale[k])
        error = None if variance is None else float(np.sqrt(variance * inverse[k, k])) * unit
        out.append((factor, n, float(slope[k]) * unit, error))
    return out


def popularity_effects(spark: SparkSession, tables: str) -> DataFrame:
    """What each first-day factor adds to a video's peak views (log) with region, category and the others held equal."""
    pairs = sinks.written(popularity_features(video_day_rows(spark, tables)), "popularity-features")
    return spark.createDataFrame(linear_effects(pairs, "target", FACTORS, ["region", "category_id"]), EFFECTS)
