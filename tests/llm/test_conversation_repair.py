"""Cheapest conversation repairs against a shortest-path search over single edits."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from twinmark.llm import conversation_repair

FITS, KEPT = {0: 2, 1: 2, 2: 3, 3: 2}, {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        visible = text.strip(" \t\n\v\f\r")
        broken = "truncated" if visible and visible[-1] not in ".!?" else None
        found.append("blank" if not visible else "duplicate" if (role, text) in seen else broken)
        seen.add((role, text))
    return found


def cheapest(turns):
    """``(cost, letters, turns left)``: the first goal that a search ordered by cost and letters reaches."""
    faults, heap, done = faults_of(turns), [(0, "", 0, 0, ())], set()
    while True:
        cost, letters, place, state, left = heapq.heappop(heap)
        if place == len(turns) and state in (0, 3):
            return cost, letters, left
        if (place, state) in done:
            continue
        done.add((place, state))
        fitting = "user" if FITS[state] == 2 else "assistant"
        heapq.heappush(heap, (cost + 5, letters + "I", place, FITS[state], (*left, (fitting, ""))))
        if place < len(turns):
            _, role, text = turns[place]
            heapq.heappush(heap, (cost + 2, letters + "D", place + 1, state, left))
            if faults[place] not in ("blank", "duplicate"):
                cost += 5 * (faults[place] == "truncated")
                heapq.heappush(heap, (cost + 1, letters + "R", place + 1, FITS[state], (*left, (fitting, text))))
                if state in KEPT.get(role[:1], {}):
                    heapq.heappush(heap, (cost, letters + "K", place + 1, KEPT[role[:1]][state], (*left, (role, text))))


def expected(turns):
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    cost, letters, left = cheapest(turns)
    faults, numbers = faults_of(turns), [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    lines = "\n".join(f"{role}:{text}" for role, text in left)
    counts = [faults.count(kind) for kind in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, letters, hashlib.sha256(lines.encode()).hexdigest()), list(left)


@pytest.fixture(scope="module")
def conversations():
    # All turns are made up for the test.
    pick = random.Random(3)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", None], ["Yes.", "No!", "Why? ", "and so", " \n", "", None]
    long = [(i, pick.choice(roles), pick.choice(texts + [f"Point {i}."] * 9)) for i in range(1_500)]
    short = [
        [(pick.choice([None, i, i]), pick.choice(roles), pick.choice(texts + [f"Turn {i}."] * 3)) for i in range(pick.randint(1, 9))]
        for _ in range(200)
    ]
    return {"long": long, "copies": [(1, "user", "Same.")] * 50, **{f"c{i}": turns for i, turns in enumerate(short)}}


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(c, t, r, x, 0, "other") for c, turns in conversations.items() for t, r, x in turns]
    schema = "conv_id string, turn long, role string, text string, place int, _row string"
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_summaries_match_a_search(spark, conversations, turns, coalesced):
    # Without coalescing the long conversation spans several tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    try:
        found = {row.conv_id: tuple(row)[1:] for row in conversation_repair.summaries(turns).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {conv: expected(rows)[0] for conv, rows in conversations.items()}


def test_repaired_turns_are_those_of_the_search(conversations, turns):
    found = {conv: [] for conv in conversations}
    for row in conversation_repair.repaired(turns).orderBy("place", "part").collect():
        found[row.conv_id].append((row.role, row.text))
    assert found == {conv: expected(rows)[1] for conv, rows in conversations.items()}


def test_no_turns_give_no_rows(turns):
    assert conversation_repair.summaries(turns.limit(0)).count() == 0
    assert conversation_repair.repaired(turns.limit(0)).count() == 0
