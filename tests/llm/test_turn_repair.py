"""Repairs of conversations against a search of every role sequence; all turns are made up for the tests."""

from __future__ import annotations

import random

import pytest

from fareflow.llm.turn_repair import align, repair_conversations

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
TURNS = "conv_id long, turn long, role string, text string, state string"


def cheapest(rows):
    """(cost, edits) over all ways to give, turn by turn, every role that may follow."""
    best = {"": (0, "")}

    def insert(table):
        for _ in range(3):
            for state, (cost, edits) in list(table.items()):
                for role in AFTER[state].replace("s", ""):
                    table[role] = min(table.get(role, (10**9, "")), (cost + 5, edits + "I"))
        return table

    for role, fault in rows:
        following = {}
        for state, (cost, edits) in insert(dict(best)).items():
            ways = [(state, 2, "D")]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                ways += [(role, extra, "K")] * (role in AFTER[state]) + [(x, 1 + extra, "R") for x in AFTER[state] if x != "s"]
            for end, more, edit in ways:
                following[end] = min(following.get(end, (10**9, "")), (cost + more, edits + edit))
        best = following
    ends = insert(dict(best))
    return min(ends[state] for state in ("", "a") if state in ends)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(17)
    made = {}
    for name, size in enumerate([*rng.choices(range(1, 12), k=300), 150, 400]):
        rows = []
        for turn in range(size):
            role = ("user", "assistant")[turn % 2] if rng.random() < 0.8 else rng.choice(["user", "assistant", "system", "tool"])
            fault = rng.choice(["", "", "", "", "", "blank", "duplicate", "truncated"])
            if fault == "duplicate" and rows:
                role, text = next(((r, t) for _, r, t, f in rows if f != "blank"), (role, None))
                fault = "duplicate" if text else "blank"
            else:
                fault = fault if fault != "duplicate" else ""
                text = {"": f"words {turn}.", "blank": " \n", "truncated": f"words {turn}"}.get(fault)
            rows.append((turn, role, text, fault))
        made[name] = rows
    return made


def test_repairs_are_the_cheapest(spark, conversations):
    table = spark.createDataFrame([(name, turn, role, text, "x") for name, rows in conversations.items()
                                   for turn, role, text, _ in rows], TURNS).repartition(3)
    report, repaired = repair_conversations(table)
    turns = {}
    for r in repaired.orderBy("conv_id", "turn").collect():
        turns.setdefault(r["conv_id"], []).append(r)
    for r in report.collect():
        rows = conversations[r["conv_id"]]
        assert (r["cost"], r["audit"]) == cheapest([(role[0], fault) for _, role, _, fault in rows]), rows
        assert [r[x] for x in ("blank", "duplicate", "truncated")] == [sum(f == x for *_, f in rows) for x in ("blank", "duplicate", "truncated")]
        sound = turns.get(r["conv_id"], [])
        roles = "".join(x["role"][0] for x in sound)
        assert [x["turn"] for x in sound] == list(range(len(sound)))
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"
        left = [x["text"] for x in sound if x["text"]]
        said = [text for _, _, text, _ in rows if text]
        assert all(text in said for text in left) and len(left) == sum(r["audit"].count(x) for x in "KR")


def test_odd_turns(spark):
    rows = [(1, None, "user", "first?", ""), (1, 3, "assistant", "last.", ""), (1, 7, None, None, ""), (2, None, "user", None, ""),
            (None, 0, "user", "a.", ""), (None, 0, "user", "a.", ""), (None, 1, "assistant", "b.", "")]
    table = spark.createDataFrame(rows, TURNS)
    report, repaired = repair_conversations(table)
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (3, 1, 0, 0, 1, 2, "KKD"), 2: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 1, 0, 1, 2, "KDK")}
    assert repaired.count() == 4
    assert [x.count() for x in repair_conversations(table.limit(0))] == [0, 0]


def test_a_band_keeps_the_cheapest_alignment():
    for kinds, target in [("uauUaso", "uaua"), ("aauu", "uaua"), ("o", "uaua")]:
        cost, edits = align(kinds, target)
        assert align(kinds, target, cost) == (cost, edits)
