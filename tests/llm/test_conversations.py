"""Repairs compared with a search over all edits, on damaged conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from terrasol.llm import conversations, queries

SCHEMA = "conv_id long, turn long, role string, text string"
TEXTS = ["One.", "Two!", "Three?", "Cut off", "", " \n", None, "Four. \t"]


def faults(rows):
    """Turns in order with the first fault of each."""
    def place(row):
        _, turn, role, text = row
        return turn is not None, turn or 0, hashlib.md5(f"{role or ''}\0{text or ''}".encode()).digest()

    seen, found = set(), []
    for _, turn, role, text in sorted(rows, key=place):
        role, text = role or "", text or ""
        stripped = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "" if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((turn, role, text, fault))
    return found


def all_edits(turns):
    """Cost, edits and remaining turns of every way to mend a conversation, with up to two insertions between turns."""
    for inserted in product(range(3), repeat=len(turns) + 1):
        for edits in product("KRD", repeat=len(turns)):
            audit = "".join("I" * n + edit for n, edit in zip(inserted, (*edits, "")))
            cost, left, at = 0, [], 0
            for edit in audit:
                cost += conversations.COSTS[edit]
                role, text, fault = turns[at][1:] if edit != "I" else ("", "", "")
                at += edit != "I"
                if edit == "D":
                    continue
                cost += 1000 if fault in ("blank", "duplicate") else 5 if fault else 0
                left.append((role if edit == "K" else "assistant" if left and left[-1][0][:1] == "u" else "user", text))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in left)):
                yield cost, audit, left


def expected(rows):
    turns = faults(rows)
    numbers = [turn for turn, *_ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    counts = [sum(turn[3] == fault for turn in turns) for fault in ("blank", "duplicate", "truncated")]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, left = min(all_edits(turns))
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()


@pytest.mark.parametrize("segment_turns", [3, 4096])
def test_repairs_are_the_cheapest(spark, monkeypatch, segment_turns):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment_turns)
    draw = random.Random(segment_turns)
    rows = [
        (conversation, draw.choice([None, *range(9)]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), draw.choice(TEXTS))
        for conversation in [None, *range(60)]
        for _ in range(draw.randrange(1, 5))
    ]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    asked = spark.createDataFrame([(None,), *((number,) for number in range(61))], "conv_id long")
    found = {row.conv_id: tuple(row)[1:] for row in queries.conversation_repairs(turns, asked).collect()}
    assert found.pop(60) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {number: expected([row for row in rows if row[0] == number]) for number in [None, *range(60)]}


def test_long_conversation_in_segments(spark, monkeypatch):
    """One conversation with most of the turns, and one turn in many copies."""
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", 50)
    roles = ["user", "assistant"]
    rows = [(1, turn, roles[turn % 2], f"Turn {turn}.") for turn in range(2000) if turn != 1000] + [(1, 7, "assistant", "Turn 7.")] * 300 + [(2, 0, "user", "Hello.")]
    repaired = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    reports = {row.conv_id: row for row in repaired.reports.collect()}
    assert (reports[1].gaps, reports[1].duplicate, reports[1].cost) == (1, 300, 300 * 2 + 2)
    assert reports[1].audit == "K" * 8 + "D" * 300 + "K" * 991 + "D" + "K" * 999
    assert (reports[2].cost, reports[2].audit) == (2, "D")
    left = repaired.turns.filter("conv_id = 1").orderBy("segment", "place").collect()
    assert [row.text for row in left] == [f"Turn {turn}." for turn in range(2000) if turn not in (999, 1000)]


def test_frequent_pairs_get_rules(spark):
    segments = spark.createDataFrame([("bcbcbcbc",)] * 20 + [("abc",)], "symbols string")
    rules = conversations.learn_rules(segments)
    assert rules[0] == "bc"
    known = conversations.Grammar(list(rules))
    assert len(known.shorten("bcbcbcbc")) < 4
    assert known.matrix(known.shorten("bcbcbcbc"))[conversations.START, conversations.ASSISTANT][0] == 0


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert queries.conversation_repairs(turns, turns).count() == 0
