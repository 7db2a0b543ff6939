"""Column profiles and campaign picks against plain Python, on rows made up for the test."""

import random
from collections import Counter

from vidlake.plans.campaign import greedy_cover
from vidlake.plans.profile import profile_columns


def test_profile_counts_every_value_exactly(spark):
    rng = random.Random(3)
    values = [None, "", " ", "24", "024", "é", "é", "a\nb", "😀😀"]
    rows = [(rng.choice(["de", "DE", None]), rng.choice(values), None if k % 2 else "") for k in range(400)] + [("xx", "b", "c"), ("xx", "a", "d")]
    got = {(r["region"], r["column_name"]): tuple(r)[2:] for r in
           profile_columns(spark.createDataFrame(rows, "region string, x string, y string"), "region", ["x", "y"]).collect()}
    expected = {}
    for region in {r[0] for r in rows}:
        for k, name in ((1, "x"), (2, "y")):
            cells = [r[k] for r in rows if r[0] == region]
            counts = Counter(c for c in cells if c)
            top = min(counts, key=lambda v: (-counts[v], v), default=None)
            lengths = [len(c) for c in counts]
            expected[region, name] = (len(cells), sum(counts.values()), len(counts), min(lengths, default=None),
                                      max(lengths, default=None), top, counts[top] if top else 0)
    assert got == expected


def test_picks_fill_the_most_open_slots(spark):
    rng = random.Random(9)
    members = {(f"m{rng.randint(0, 11)}", rng.choice("abc"), rng.randint(0, 12)) for _ in range(120)}
    expected, filled = [], set()
    while len(filled) < len({m[1:] for m in members}) and len(expected) < 6:
        new = Counter(m[0] for m in members if m[1:] not in filled)
        best = min(new, key=lambda m: (-new[m], m))
        expected.append((best, new[best]))
        filled |= {m[1:] for m in members if m[0] == best}
    table = spark.createDataFrame(sorted(members), "m string, a string, b int")
    assert greedy_cover(table, "m", ["a", "b"], 6) == expected
    assert greedy_cover(table.where("m = 'm1'"), "m", ["a", "b"], 6)[1:] == []
    assert greedy_cover(table.where("false"), "m", ["a", "b"], 6) == []
