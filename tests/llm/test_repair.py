"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from streamfold.llm.repair import Repair, repair_conversations

TEXTS = ["Yes.", "No!", "Why?", "cut off", "and so", " \n", "", "Fine. ", "Ünd?"]
SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def _faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _search(turns, faults):
    """The cheapest edits by trying all of them, with up to two insertions in each place."""
    best = None

    def go(i, roles, repaired, letters, cost, inserted):
        nonlocal best
        if best is not None and cost > best[0] or not re.fullmatch("s?(ua)*u?", "".join(roles)):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(roles)):
            best = min(best or (99, ""), (cost, letters, "\n".join(repaired)))
        if inserted < 2:
            for role in ("user", "assistant"):
                go(i, [*roles, role[0]], [*repaired, f"{role}:"], letters + "I", cost + 2, inserted + 1)
        if i < len(turns):
            _, role, text = turns[i]
            go(i + 1, roles, repaired, letters + "D", cost + 3, 0)
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                go(i + 1, [*roles, role[:1]], [*repaired, f"{role}:{text}"], letters + "K", cost + more, 0)
                for other in ("user", "assistant"):
                    go(i + 1, [*roles, other[0]], [*repaired, f"{other}:{text}"], letters + "R", cost + more + 2, 0)

    go(0, [], [], "", 0, 0)
    return best


def _expected(turns):
    turns = sorted([(n, " " if r is None else r, " " if t is None else t) for n, r, t in turns],
                   key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, numbers = _faults(turns), {n for n, _, _ in turns} - {None}
    cost, letters, repaired = _search(turns, faults)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            cost, letters, hashlib.sha256(repaired.encode()).hexdigest())


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_search_through_all_edits(spark, seed):
    rng, rows = random.Random(seed), []
    for conversation in [None, *range(150)]:
        for turn in range(rng.randint(1, 6)):
            number = rng.choice([None, turn, turn, turn, turn + 3])
            rows.append((conversation, number, rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None]),
                         rng.choice([*TEXTS, None]), 7))
    rng.shuffle(rows)
    every = spark.createDataFrame([(c,) for c in [None, 999, *range(150)]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), every).collect()}
    want = {c: _expected([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == want


def test_settled_edits_leave_the_tree():
    repair = Repair()
    for i in range(3000):
        repair.add(("user", "assistant")[i % 2], f"turn {i}.", None)
    assert len(repair.audit) > 2990
    assert repair.finish()[:2] == (0, "K" * 3000)


def test_ties_that_stay_open_to_the_end():
    repair = Repair()
    for i in range(20001):
        repair.add("user", f"turn {i}.", None)
    cost, letters, _ = repair.finish()
    assert (cost, letters) == (20002, "KI" + "KR" * 10000)


def test_an_empty_table_gives_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
