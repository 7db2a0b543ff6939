"""Mixing sources to target weights as a minimum-cost flow.

Documents are grouped by the set of sources they belong to. Each group can
deliver its words once at a low cost and again at a higher one, to any of its
sources; each source takes its target. The cheapest flow repeats as little as
the targets allow, also where sources overlap. It is solved on the driver over
one node per distinct set of sources, however many documents there are. Then
documents are picked in a seeded random order until a group has delivered its
share; sums over ranges of that order find the cut, so no group is ever sorted
or gathered.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window, functions as F

MAX_GROUPS = 100_000
SLOTS = 4096  # ranges of the random order that are summed at a time


def target_words(sizes: dict[str | None, int], weights: list[float], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words, dealt by weight, at most ``most`` times a source's own.

    ``weights`` go round the sources in code-point order, null last. What a
    full source can't take is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, full, out = share * sum(sizes.values()), set(), {}
    while len(full) < len(order):
        total = sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and left * weight[s] / total > most * sizes[s]}
        if not over:
            return out | {s: left * weight[s] / total for s in order if s not in full}
        out |= {s: float(most * sizes[s]) for s in over}
        left -= sum(out[s] for s in over)
        full |= over
    return out


def cheapest_flow(groups: dict[tuple, int], targets: dict[str | None, int], repeats: int) -> dict[tuple, int]:
    """Words that each group of sources delivers, with ``k`` as the price of a word's k-th use.

    Successive shortest paths. ``groups`` maps sets of sources to their words.
    """
    room: dict = defaultdict(dict)
    price: dict = defaultdict(dict)

    def arc(a, b, capacity: int, cost: int) -> None:
        room[a][b], price[a][b] = capacity, cost
        room[b].setdefault(a, 0)
        price[b][a] = -cost

    for group, size in groups.items():
        for use in range(1, repeats + 1):
            arc("start", ("use", group, use), size, use)
            arc(("use", group, use), ("group", group), size, 0)
        for source in group:
            if source in targets:
                arc(("group", group), ("source", source), repeats * size, 0)
    for source, words in targets.items():
        arc(("source", source), "end", words, 0)

    while True:
        cost, back, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 0 and cost[a] + price[a][b] < cost.get(b, float("inf")):
                    cost[b], back[b] = cost[a] + price[a][b], a
                    queue.append(b)
        if "end" not in back:
            break
        path, b = [], "end"
        while b != "start":
            path.append((back[b], b))
            b = back[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow
    return {g: sum(room[("use", g, use)]["start"] for use in range(1, repeats + 1)) for g in groups}


def _cuts(docs: DataFrame, rests: DataFrame) -> DataFrame:
    """Where in the random order each group has delivered its rest: documents below ``cut`` are taken once more.

    Sums over 4096 ranges of the order find the range of the cut; the same
    within that range finds it to a sixteen-millionth of the group.
    """
    upto = Window.partitionBy("_group").orderBy("slot")
    place = rests.select("_group", "rest", F.lit(0).cast("long").alias("range"))
    for level in (1, 2):
        within = F.floor(F.col("_order") / SLOTS) if level == 1 else F.col("_order")
        near = docs.join(F.broadcast(place), docs["_group"].eqNullSafe(place["_group"])).drop(place["_group"])
        if level == 2:
            near = near.where(F.floor(F.col("_order") / SLOTS) == F.col("range"))
        sums = (near.groupBy("_group", "rest", within.alias("slot")).agg(F.sum("size").alias("words"))
                .withColumn("after", F.sum("words").over(upto))
                .withColumn("before", F.col("after") - F.col("words")))
        # The range in which the sum passes the rest; at the last level the nearer side of the document there.
        place = (sums.where("before <= rest and rest < after")
                 .select("_group", (F.col("rest") - F.col("before")).alias("rest"), F.col("slot").alias("range"), "words"))
    return place.select("_group", (F.col("range") + (2 * F.col("rest") >= F.col("words")).cast("long")).alias("cut"))


def mix(docs: DataFrame, targets: dict[str | None, float], repeats: int = 2, seed: int = 7) -> DataFrame:
    """``docs`` with ``times`` (int): how often the mix uses each document, from 0 to ``repeats``.

    ``docs`` has doc_id, size (words, long) and sources (array<string>, the
    sources a document belongs to; null is a source like any other). The words
    taken for each source come within about a document of its target, if its
    documents hold enough. The choice depends only on seed, doc_id and the
    sizes, so reruns agree. All columns stay as they are, but for one named
    times, which is replaced.
    """
    docs = docs.drop("times").select(F.struct("*").alias("_row"), "doc_id", "size", "sources").withColumns({"_group": F.array_sort(F.array_distinct("sources")),
                             "_order": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLOTS * SLOTS))})
    found = docs.groupBy("_group").agg(F.sum("size").alias("size")).limit(MAX_GROUPS + 1).collect()
    if len(found) > MAX_GROUPS:
        raise ValueError(f"documents belong to more than {MAX_GROUPS} different sets of sources")
    groups = {tuple(r["_group"]): r["size"] or 0 for r in found if r["_group"] is not None}
    flow = cheapest_flow(groups, {s: round(words) for s, words in targets.items()}, repeats)
    shares = [(list(g), flow[g] // size, flow[g] % size) for g, size in groups.items() if size]
    plan = docs.sparkSession.createDataFrame(shares, "_group array<string>, whole long, rest long")
    cuts = docs.sparkSession.createDataFrame(_cuts(docs, plan.select("_group", "rest").where("rest > 0")).collect(),
                                             "_group array<string>, cut long")
    plan = plan.join(F.broadcast(cuts), plan["_group"].eqNullSafe(cuts["_group"]), "left").drop(cuts["_group"])
    times = F.coalesce("whole", F.lit(0)) + F.coalesce((F.col("_order") < F.col("cut")).cast("long"), F.lit(0))
    return (docs.join(F.broadcast(plan), docs["_group"].eqNullSafe(plan["_group"]), "left").drop(plan["_group"])
            .select("_row.*", times.cast("int").alias("times")))
