"""Repairs of conversations that are made up for these tests."""

import hashlib
import random

import pytest

from medintake.llm import conversation_repair
from tests.llm import brute

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def made_conversations(count, longest, seed):
    pick = random.Random(seed)
    rows = []
    for conv in range(count):
        for turn in range(pick.randint(1, longest)):
            role = pick.choice(["system", "tool", None]) if pick.random() < 0.2 else ("user", "assistant")[turn % 2]
            text = pick.choice(["Yes.", "No!  ", "cut", " \t", None, f"Number {turn}?", f"Number {turn}."])
            rows.append((conv, turn + pick.randint(0, 1) * 7, role, text, "other column"))
    return rows


def expected(rows):
    """What the summary of one conversation must say."""
    rows = sorted((r[1], r[2] or "", r[3] or "") for r in rows)
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.strip()[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        faults.append(fault)
        seen.add((role, text))
    cost, audit, roles = brute.cheapest_edits([(r[1][:1], f) for r, f in zip(rows, faults, strict=True)])
    lines, left, kept = [], iter(rows), iter(roles)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, "", "")
        if edit != "D":
            initial = next(kept)
            lines.append(f"{role if edit == 'K' else NAMES[initial]}:{text}")
    turns = {r[0] for r in rows}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(turns), *counts, illegal, cost, audit, digest)


@pytest.mark.parametrize(("count", "longest", "held_back"), [(150, 9, 256), (3, 900, 256), (40, 30, 1)])
def test_repairs_are_the_cheapest_of_all(spark, monkeypatch, count, longest, held_back):
    rows = made_conversations(count, longest, count)
    edits = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = {r[0]: tuple(r[1:]) for r in conversation_repair.summarize(edits).collect()}
    assert got == {i: expected([r for r in rows if r[0] == i]) for i in range(count)}
    monkeypatch.setattr(conversation_repair, "HELD_BACK", held_back)
    for conv in range(min(count, 40)):
        repair = conversation_repair.Repair()
        turns = spark_free_turns([r for r in rows if r[0] == conv])
        found = [edit for turn in turns for edit, _, _ in repair.add(turn)] + [edit for edit, _, _ in repair.end()]
        assert "".join(found) == got[conv][6]


def spark_free_turns(rows):
    turns, seen = [], set()
    for turn, role, text in sorted((r[1], r[2] or "", r[3] or "") for r in rows):
        end = text.strip()[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        turns.append(conversation_repair.Turn(turn, role, text, fault))
        seen.add((role, text))
    return turns


def test_edits_give_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello?", ""), (1, 1, "user", "Are you there?", ""), (1, 2, "assistant", "Yes.", "")]
    edits = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert [(r.edit, r.turn, r.role, r.text) for r in edits] == [
        ("K", 0, "user", "Hello?"),
        ("I", None, "assistant", ""),
        ("K", 1, "user", "Are you there?"),
        ("K", 2, "assistant", "Yes."),
    ]


def test_an_empty_table_and_a_very_long_turn(spark):
    assert conversation_repair.repair(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, "user", "word " * 400_000 + ".", ""), (None, None, "assistant", "Well.", "")]
    found = conversation_repair.summarize(conversation_repair.repair(spark.createDataFrame(rows, SCHEMA))).first()
    assert (found.conv_id, found.gaps, found.cost, found.audit) == (None, 0, 6, "IKKI")
