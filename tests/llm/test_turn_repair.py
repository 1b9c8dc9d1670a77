"""Repaired conversations against a search of all edits (all turns are made up)."""

import hashlib
import heapq
import random
from itertools import groupby

import pytest

from coinlens.llm import turn_repair as repair


def faults_of(rows):
    seen, found = set(), []
    for role, text in rows:
        core = text.strip(" \t\n\r\x0b\x0c")
        found.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Dijkstra over whole edit strings: cost, letters and repaired turns."""
    faults = faults_of(rows)
    fits = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, letters, out
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in ("user", "assistant"):
            if role[0] in fits[last]:
                heapq.heappush(queue, (cost + 5, letters + "I", at, role[0], (*out, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, last, out))
            for new, letter, price in ((role, "K", 0), ("user", "R", 1), ("assistant", "R", 1)):
                if faults[at] in (None, "truncated") and new[:1] and new[0] in fits[last]:
                    more = 5 if faults[at] else 0
                    heapq.heappush(queue, (cost + price + more, letters + letter, at + 1, new[0], (*out, (new, text))))


def ordered(rows):
    return [(r or "", t or "") for _, r, t in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "", x[2] or ""))]


def reported(rows):
    said, turns = ordered(rows), [t for t, *_ in rows if t is not None]
    cost, letters, out = cheapest(said)
    faults = faults_of(said)
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *[faults.count(x) for x in ("blank", "duplicate", "truncated")],
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:])),
        cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(6)
    roles = ["user", "assistant"] * 6 + ["system", "tool", None, "", "User"]
    texts = ["Yes.", "No!", "Why?", "cut off", " \n", None, "Well. \t", "é.", *(f"{i}." for i in range(40))]
    made = {}
    for conv in range(150):
        turns = range(pick.choice([1, 2, 3, 5, 9, 20, 70]))
        made[conv] = [(pick.choice([t, t, t, t + 1, None]), pick.choice(roles), pick.choice(texts)) for t in turns]
    made[0] = [(i, ("user", "assistant")[i % 2], f"turn {i}.") for i in range(200)]
    made[1] = made[0][:131] + made[0][:131]
    made[2] = [(None, "user", "a")] * 5
    made[None] = [(3, "system", "Only this.")]
    return made


@pytest.mark.parametrize("run", [64, 3])
def test_reports_equal_a_search_of_all_edits(spark, conversations, monkeypatch, run):
    monkeypatch.setattr(repair, "RUN", run)
    rows = [(c, *row, "x") for c, turns in conversations.items() for row in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string").repartition(4)
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(table).collect()}
    assert got == {c: reported(turns) for c, turns in conversations.items()}


def test_repaired_turns_alternate(spark, conversations):
    rows = [(c, *row) for c, turns in conversations.items() for row in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted((tuple(r) for r in repair.repair_turns(table).collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    for conv, turns in groupby(got, key=lambda r: r[0]):
        turns = list(turns)
        assert [t for _, t, *_ in turns] == list(range(len(turns)))
        assert tuple((r, t) for *_, r, t in turns) == cheapest(ordered(conversations[conv]))[2]


def test_no_conversations_need_no_repair(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(none).count() == 0 and repair.repair_turns(none).count() == 0
