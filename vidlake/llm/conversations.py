"""Repair of conversations whose turns are missing, doubled, cut off or in the wrong role.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation: a string of role initials that is fixed once
its length is. The turns are aligned to every length that can still win, in a
Wagner-Fischer table of which only the band that the best cost so far allows is
filled (Ukkonen); of equally cheap alignments the least audit string wins.

Long conversations are aligned in stretches of ``STRETCH`` turns, for each state
in which the alternation may enter and leave one, and the cheapest chain of
stretches is taken; this gives the same result as one table for all turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vidlake.llm.common import saved

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
STRETCH = 8
GROUP = 64            # turns gathered in one string before a conversation's strings are joined
NEVER = 1 << 60

# Where the alternation stands: at the start, or after a system, user or assistant turn.
START, AFTER_S, AFTER_U, AFTER_A = range(4)
AFTER = {"s": AFTER_S, "u": AFTER_U, "a": AFTER_A}
ROLE = {"u": "user", "a": "assistant"}
# The turns that must follow at the end of a conversation, and their cost.
TAIL = {START: (0, ""), AFTER_S: (2 * INSERT, "II"), AFTER_U: (INSERT, "I"), AFTER_A: (0, "")}

# A turn's code: its role (system, user, assistant, other) and its first fault (none, blank, duplicate, truncated).
CODES = "ABCDEFGHIJKLMNOP"
INITIAL = {c: "sua?"[k // 4] for k, c in enumerate(CODES)}
FAULT = {c: k % 4 for k, c in enumerate(CODES)}
_TO_INITIALS = str.maketrans(INITIAL)


def following(state: int) -> str:
    """The initial of the user or assistant turn that comes next."""
    return "a" if state == AFTER_U else "u"


def targets(state: int, length: int) -> Iterator[str]:
    """The strings of that many initials that may follow a state."""
    alternation = "ua" * (length // 2 + 1)
    if state == START and length:
        yield "s" + alternation[:length - 1]
    yield alternation[state == AFTER_U:][:length]


def align(codes: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cheapest edits that turn the turns into ``target``, ending with an edit of a turn; None if above ``limit``.

    ``cost[i][j]`` is for the turns from i and the initials from j on. A
    diagonal costs at least its distance from both corners.
    """
    n, length = len(codes), len(target)

    def drift(steps: int) -> int:
        return INSERT * steps if steps > 0 else -DELETE * steps

    band = [d for d in range(-n, length + 1) if drift(d) + drift(length - n - d) <= limit]
    if not band:
        return None
    cost = [[NEVER] * (length + 2) for _ in range(n + 1)]
    cost[n][length] = 0
    for i in range(n - 1, -1, -1):
        fault, initial = FAULT[codes[i]], INITIAL[codes[i]]
        below, row = cost[i + 1], cost[i]
        kept = NEVER if fault in (1, 2) else TRUNCATED * (fault == 3)
        for j in range(min(length, i + band[-1]), max(0, i + band[0]) - 1, -1):
            best = DELETE + below[j]
            if j < length:
                change = 0 if initial == target[j] else NEVER if target[j] == "s" else RELABEL
                best = min(best, kept + change + below[j + 1], NEVER if target[j] == "s" else INSERT + row[j + 1])
            row[j] = min(best, NEVER)
    if cost[0][0] > limit or cost[0][0] == NEVER:
        return None
    audit, i, j = "", 0, 0
    while i < n:  # the least letter of those on a cheapest way: D, I, K, R
        left = cost[i][j]
        if DELETE + cost[i + 1][j] == left:
            audit, i = audit + "D", i + 1
        elif target[j] != "s" and INSERT + cost[i][j + 1] == left:
            audit, j = audit + "I", j + 1
        else:
            audit, i, j = audit + ("K" if INITIAL[codes[i]] == target[j] else "R"), i + 1, j + 1
    return cost[0][0], audit


class Aligner:
    """Alignments of stretches, remembered: most conversations share their few patterns."""

    LIMIT = 200_000

    def __init__(self):
        self.known: dict[tuple[str, int], dict[int, tuple[int, str]]] = {}

    def stretch(self, codes: str, state: int) -> dict[int, tuple[int, str]]:
        """The cheapest cost and its least audit for every state in which the alternation can leave the stretch."""
        if (found := self.known.get((codes, state))) is not None:
            return found
        found = {}
        n = len(codes)
        for length in sorted(range(2 * n + 3), key=lambda x: abs(x - n)):
            for target in targets(state, length):
                leaves = AFTER[target[-1]] if target else state
                limit = found[leaves][0] if leaves in found else NEVER - 1
                if (better := align(codes, target, limit)) and (leaves not in found or better < found[leaves]):
                    found[leaves] = better
        if len(self.known) >= self.LIMIT:
            self.known.clear()
        self.known[codes, state] = found
        return found

    def conversation(self, parts: list[str]) -> tuple[int, list[tuple[int, str]]]:
        """The cost of repairing a conversation of these stretches and, for each, its first state and its audit."""
        ahead = [{state: cost for state, (cost, _) in TAIL.items()}]  # cheapest cost from each state on, last stretch first
        for k in range(len(parts) - 1, -1, -1):
            states = (AFTER_S, AFTER_U, AFTER_A, START) if k else (START,)
            ahead.append({s: min(cost + ahead[-1][t] for t, (cost, _) in self.stretch(parts[k], s).items()) for s in states})
        ahead.reverse()
        state, out = START, []
        for k, part in enumerate(parts):
            # Audits of one stretch end with an edit of its last turn, so none is the beginning of another.
            last = k == len(parts) - 1
            audit, leaves = min((audit + (TAIL[t][1] if last else ""), t) for t, (cost, audit) in self.stretch(part, state).items()
                                if cost + ahead[k + 1][t] == ahead[k][state])
            out.append((state, audit))
            state = leaves
        return ahead[0][START], out


def stretches(codes: str) -> list[str]:
    return [codes[k:k + STRETCH] for k in range(0, len(codes), STRETCH)]


_PLAN = pa.list_(pa.struct([("state", pa.int32()), ("audit", pa.string())]))
_JUDGED = pa.schema([*((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string()), ("edits", pa.list_(pa.struct([("block", pa.int64()), ("plan", _PLAN)])))])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and audit of whole conversations, from the codes of their turns."""
    aligner = Aligner()
    for batch in batches:
        out = []
        for groups in batch["groups"].to_pylist():
            codes = "".join(g["codes"] for g in groups)
            initials = codes.translate(_TO_INITIALS)
            numbered = [g for g in groups if g["turns"]]
            turns = sum(g["turns"] for g in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
            faults = [sum(map(codes.count, CODES[k::4])) for k in range(4)]
            cost, plan = aligner.conversation([part for g in groups for part in stretches(g["codes"])])
            rest = iter(plan)
            out.append({
                "gaps": numbered[-1]["high"] - numbered[0]["low"] + 1 - turns if numbered else 0,
                "blank": faults[1], "duplicate": faults[2], "truncated": faults[3],
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                "cost": cost, "audit": "".join(audit for _, audit in plan),
                "edits": [{"block": g["block"], "plan": [dict(zip(("state", "audit"), next(rest))) for _ in stretches(g["codes"])]}
                          for g in groups]})
        made = pa.RecordBatch.from_pylist(out, _JUDGED)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], *made.columns], ["conv_id", *_JUDGED.names])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns in a written table, with their ``place`` in (conv_id, turn, role, text) order and the ``block`` it falls in.

    Rows are dealt by range, so a long conversation lies in many partitions.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    placed = (rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
              .withColumn("place", F.monotonically_increasing_id()))
    return saved(placed, "ordered-turns").withColumn("block", F.floor(F.col("place") / GROUP))


def judge(ordered: DataFrame) -> DataFrame:
    """One row per conversation of ``ordered_turns``: its faults, the cost and audit of its repair, and the edits by block."""
    firsts = (ordered.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min("place").alias("place"))
              .select("place", F.lit(True).alias("first")))
    solid = r"[^\x20\x09-\x0D]"
    fault = (F.when(~F.col("text").rlike(solid), 1).when(F.col("first").isNull(), 2)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0))
    role = F.greatest(F.instr(F.lit("sua"), F.left("role", F.lit(1))), F.lit(0))
    role = F.when((role == 0) | (F.col("role") == ""), 3).otherwise(role - 1)
    coded = ordered.join(firsts, "place", "left").select(
        "conv_id", "block", "turn", F.struct("place", F.substring(F.lit(CODES), role * 4 + fault + 1, F.lit(1)).alias("code")).alias("at"))
    blocks = coded.groupBy("conv_id", "block").agg(
        F.array_join(F.array_sort(F.collect_list("at"))["code"], "").alias("codes"), F.min("turn").alias("low"),
        F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"))
    groups = blocks.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("block", "codes", "low", "high", "turns"))).alias("groups"))
    kind = groups.schema["conv_id"].dataType.simpleString()
    return groups.mapInArrow(_judge, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                     "cost long, audit string, edits array<struct<block: long, plan: array<struct<state: int, audit: string>>>>")


def repaired(state: int, audit: str, turns: Iterator[tuple]) -> Iterator[tuple]:
    """The (turn, role, text) that the audit of one stretch makes of its turns; an inserted turn has no number and no text."""
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(turns)
        if edit != "D":
            initial = role[:1] if edit == "K" else following(state)
            yield turn, role if edit == "K" else ROLE[initial], text
            state = AFTER[initial]


def repaired_turns(ordered: DataFrame, judged: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of the repaired conversations, each in one partition and in order.

    Turns and edits come sorted, so a task holds the turns of one block at a time.
    """
    plans = judged.select("conv_id", F.explode("edits").alias("edit")).select("conv_id", "edit.block", "edit.plan")
    both = (ordered.withColumn("plan", F.lit(None).cast(plans.schema["plan"].dataType))
            .unionByName(plans, allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", "block", "place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, plan, turns = None, [], []

        def block() -> list[tuple]:
            rest = iter(turns)
            return [(conv_id, *row) for part in plan for row in repaired(part["state"], part["audit"], rest)]

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["plan"] is None:
                    turns.append((row["turn"], row["role"], row["text"]))
                else:  # the edits of a block come before its turns
                    out += block()
                    conv_id, plan, turns = row["conv_id"], row["plan"], []
            yield _rows(out, batch.schema)
        if plan:
            yield _rows(block(), batch.schema)

    return both.mapInArrow(run, both.select("conv_id", "turn", "role", "text").schema)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    names = ["conv_id", "turn", "role", "text"]
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, schema.field(n).type) for n, c in zip(names, columns)], names)


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, joined by line breaks; text is hashed as it streams by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                line = f"{row['role']}:{row['text']}".encode()
                if digest is None or row["conv_id"] != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = row["conv_id"], hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                             ["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, repaired.select("conv_id", F.lit("").alias("repaired_sha256")).schema)


def repair_audit(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns go by number, null first, then by role and text. Null roles and texts
    count as one space. Repeated rows are duplicates of the first. All turns
    with a null conv_id are one conversation. A conversation of which nothing is
    left has the digest of the empty string; no turns give no rows.
    """
    ordered = ordered_turns(turns)
    judged = saved(judge(ordered), "judged-conversations")
    hashed = digests(repaired_turns(ordered, judged)).withColumnRenamed("conv_id", "_id")
    return (judged.join(hashed, judged["conv_id"].eqNullSafe(hashed["_id"]), "left").drop("_id", "edits")
            .fillna(hashlib.sha256().hexdigest(), ["repaired_sha256"]))
