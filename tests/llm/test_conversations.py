import hashlib
import random
import re
from functools import lru_cache
from itertools import groupby

import pytest

from vidlake.llm import conversations as repair

# All turns here are made up for the tests.
TEXTS = ["Hello.", "Hello", "Yes!", "no?", " ", "", "a.b", "Fine. \n", None]


def cheapest(codes):
    """(cost, audit) by trying every edit of every turn, with at most two insertions before each and at the end."""
    @lru_cache(None)
    def best(k, state, inserted):
        options = []
        if k == len(codes) and state in (repair.START, repair.AFTER_A):
            options.append((0, ""))
        moves = []
        new = repair.AFTER[repair.following(state)]
        if inserted < 2:
            moves.append((3, "I", k, new, inserted + 1))
        if k < len(codes):
            initial, fault = repair.INITIAL[codes[k]], repair.FAULT[codes[k]]
            moves.append((4, "D", k + 1, state, 0))
            if fault not in (1, 2):
                extra = 3 * (fault == 3)
                if initial == repair.following(state) or initial == "s" and state == repair.START:
                    moves.append((extra, "K", k + 1, repair.AFTER[initial], 0))
                moves.append((3 + extra, "R", k + 1, new, 0))
        for cost, letter, *then in moves:
            if (rest := best(*then)) is not None:
                options.append((cost + rest[0], letter + rest[1]))
        return min(options, default=None)

    return best(0, repair.START, 0)


def test_stretches_give_the_cheapest_and_least_audit():
    rng = random.Random(1)
    aligner = repair.Aligner()
    for _ in range(1500):
        codes = "".join(rng.choices(repair.CODES, [6, 1, 1, 1, 20, 2, 2, 2, 20, 2, 2, 2, 2, 1, 1, 1], k=rng.randint(1, 12)))
        cuts = sorted(rng.sample(range(1, len(codes)), rng.randint(0, min(3, len(codes) - 1)))) if len(codes) > 1 else []
        parts = [codes[a:b] for a, b in zip([0, *cuts], [*cuts, len(codes)])]
        parts = [p for part in parts for p in repair.stretches(part)]
        cost, plan = aligner.conversation(parts)
        assert (cost, "".join(audit for _, audit in plan)) == cheapest(codes), codes


def by_hand(rows):
    """conv_id to the expected columns, from plain rows."""
    rows = sorted(((c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows),
                  key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], r[3].encode()))
    out = {}
    for conv_id, turns in groupby(rows, key=lambda r: r[0]):
        turns, seen, codes = list(turns), set(), ""
        for _, _, role, text in turns:
            solid = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = 1 if not solid else 2 if (role, text) in seen else 3 if solid[-1] not in ".!?" else 0
            seen.add((role, text))
            codes += repair.CODES[("sua".index(role[0]) if role[:1] in ("s", "u", "a") else 3) * 4 + fault]
        cost, audit = cheapest(codes)
        lines, state, rest = [], repair.START, iter(turns)
        for edit in audit:
            _, _, role, text = (0, 0, "", "") if edit == "I" else next(rest)
            if edit != "D":
                role = role if edit == "K" else {"u": "user", "a": "assistant"}[repair.following(state)]
                lines.append(f"{role}:{text}")
                state = repair.AFTER[role[0]]
        numbers = {t for _, t, _, _ in turns if t is not None}
        initials = [r[:1] for _, _, r, _ in turns]
        out[conv_id] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                        *[sum(repair.FAULT[c] == k for c in codes) for k in (1, 2, 3)],
                        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.mark.parametrize("group", [64, 4])
def test_tables_equal_repair_by_hand(spark, monkeypatch, group):
    monkeypatch.setattr(repair, "GROUP", group)
    rng = random.Random(2)
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 11)):
            role = rng.choices([["user", "assistant"][turn % 2], "user", "system", "admin", "tool", "", None], [20, 2, 2, 1, 1, 1, 1])[0]
            row = (conv, rng.choices([turn, turn + 3, None], [20, 1, 1])[0], role, f"{turn} " * rng.randint(0, 1) + str(rng.choice(TEXTS)))
            rows += [row] * rng.choices([1, 2], [15, 1])[0]
    rows += [(500, k, ["user", "assistant"][k % 2], f"turn {k}.") for k in range(1, 200) if k % 50]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_audit(turns).collect()}
    assert got == by_hand(rows)


def test_empty_table_and_conversations_without_id(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hello."), (None, 2, "user", "Hello.")],
                                  "conv_id string, turn int, role string, text string")
    assert repair.repair_audit(turns.limit(0)).count() == 0
    row = repair.repair_audit(turns).first()
    assert (row["conv_id"], row["duplicate"], row["illegal"], row["audit"]) == (None, 1, 1, "KDI")


def test_repaired_turns_keep_their_texts(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "Welcome."), (1, 2, "user", "Hello."), (1, 3, "assistant", "So")],
                                  "conv_id int, turn int, role string, text string")
    ordered = repair.ordered_turns(turns)
    got = repair.repaired_turns(ordered, repair.judge(ordered)).collect()
    assert [tuple(r) for r in got] == [(1, None, "user", ""), (1, 1, "assistant", "Welcome."), (1, 2, "user", "Hello."),
                                       (1, 3, "assistant", "So")]
