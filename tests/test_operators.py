"""Operators against brute-force answers on small made-up inputs."""

import itertools
import random

import numpy as np
import pytest

from vidlake.operators.graph import connected_components, pagerank
from vidlake.operators.quantiles import exact_quantile
from vidlake.plans.models import near_duplicate_pairs


def test_exact_quantile_matches_numpy_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [("small", float(v)) for v in (5, 1, 9, 3)] + [("one", 7.0), ("nulls", None), ("small", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.5, 0.9, 0.0, 1.0):
        got = {r["g"]: r["q"] for r in exact_quantile(df, ["g"], "v", q, "q").collect()}
        for g in ("hot", "small", "one"):
            vals = [v for k, v in rows if k == g and v is not None]
            assert got[g] == pytest.approx(float(np.quantile(vals, q)))
        assert "nulls" not in got


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "g"), ("g", "h"), ("h", "f"), ("x", "c")]
    comp = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert comp == {v: find(v) for v in parent}


def test_connected_components_on_a_long_chain_and_a_star(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    star = [("z", f"s{i}") for i in range(50)]
    comp = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(chain + star, "src string, dst string")).collect()}
    assert all(comp[f"n{i:04d}"] == "n0000" for i in range(301))
    assert all(comp[f"s{i}"] == "s0" for i in range(50)) and comp["z"] == "s0"


@pytest.mark.parametrize("local_edges", [500_000, 0, 6])
def test_pagerank_matches_power_iteration(spark, local_edges):
    edges = [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("c", "d", 1.0), ("e", "f", 1.0)]
    got = {r["node"]: r["score"] for r in pagerank(
        spark.createDataFrame(edges, "src string, dst string, w double"), "src", "dst", "w",
        local_edges=local_edges).collect()}
    nodes = sorted({n for e in edges for n in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    m = (w / w.sum(axis=1, keepdims=True)).T
    s = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        s = 0.15 / len(nodes) + 0.85 * m @ s
    assert sum(got.values()) == pytest.approx(1.0)
    for n in nodes:
        assert got[n] == pytest.approx(s[idx[n]], rel=1e-7)


def test_near_duplicates_match_brute_force(spark):
    # Made-up titles: series episodes, a re-upload with different case, and unrelated titles.
    base = ["big match highlights part {}", "Cooking pasta at home live {}", "news of the day {}"]
    titles = [(f"v{i:03d}", base[i % 3].format(i // 3)) for i in range(60)]
    titles += [("w001", "BIG MATCH HIGHLIGHTS PART 1"), ("w002", "totally different words here"),
               ("w003", "two words")]
    got = {(r["video_a"], r["video_b"]): r["jaccard"] for r in near_duplicate_pairs(
        spark.createDataFrame(titles, "video_id string, title string"), 0.7).collect()}
    sets = {v: set(t.casefold().split()) for v, t in titles}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = sets[a], sets[b]
        if len(sa) >= 3 and len(sb) >= 3 and len(sa & sb) / len(sa | sb) >= 0.7:
            truth[(a, b)] = len(sa & sb) / len(sa | sb)
    assert set(got) <= set(truth)
    assert len(set(got) & set(truth)) >= 0.9 * len(truth)
    for k, v in got.items():
        assert v == pytest.approx(truth[k])
