"""Dated metadata versions and missing days against plain Python."""

import datetime as dt
import random

from vidlake.plans.history import day_gaps, metadata_versions

START = dt.date(2021, 1, 1)


def day(k):
    return START + dt.timedelta(days=k)


def test_versions_carry_values_and_return(spark):
    rng = random.Random(1)
    rows, expected = [], set()
    for video in range(60):
        state, versions = {}, []
        for k in sorted(rng.sample(range(30), rng.randint(1, 12))):
            seen = {r: (rng.choice([None, " A", "A　", "a", "é", "é"]), rng.choice([None, "c", "C"]), rng.choice([1, 1, 2, None]))
                    for r in rng.sample(["de", "DE", "fr"], rng.randint(1, 3))}
            rows += [(str(video), r, day(k), *s) for r, s in seen.items()]
            for name, value in zip(("title", "channel", "category"), seen[min(seen)]):
                if value is not None:
                    state[name] = {"é": "é"}.get(value, value.strip() if name == "title" else value) if name != "category" else value
            now = tuple(state.get(n) for n in ("title", "channel", "category"))
            if not versions or versions[-1][1] != now:
                versions.append((day(k), now))
        ends = [v[0] - dt.timedelta(days=1) for v in versions[1:]] + [None]
        expected |= {(str(video), n, v[0], end, *v[1]) for n, (v, end) in enumerate(zip(versions, ends), 1)}
    days = spark.createDataFrame(rows, "video_id string, region string, trending_day date, title string, channel_title string, category_id int")
    got = metadata_versions(days).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_gaps_at_both_ends_and_inside(spark):
    present = {"de": range(0, 10), "fr": [3, 4, 7], "us": [0, 9, 9, 5]}
    rows = [(r, day(k)) for r, ks in present.items() for k in ks]
    got = {(r["region"], r["gap_start"], r["gap_end"], r["days"]) for r in day_gaps(spark.createDataFrame(rows, "region string, day date")).collect()}
    want = {("fr", 0, 2), ("fr", 5, 6), ("fr", 8, 9), ("us", 1, 4), ("us", 6, 8)}
    assert got == {(r, day(a), day(b), b - a + 1) for r, a, b in want}
    assert day_gaps(spark.createDataFrame([], "region string, day date")).count() == 0
