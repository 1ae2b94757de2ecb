"""Repairs of conversations against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from depthwise.llm.conversations import repair, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, block string, edits int"


def cheapest(turns: list[tuple]) -> tuple:
    """What the report says of one conversation, found by trying all edits."""
    turns = sorted([(t is not None, t or 0, r, x) for t, r, x in turns])
    counts, seen, kinds = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, _, role, text in turns:
        said = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        counts.update({fault: counts[fault] + 1} if fault else {})
        kinds.append(fault)
    # The cheapest edits for each sequence of roles so far; sequences are told apart by how they may go on.
    ways = {"": (0, "", "")}

    def grown(ways):
        for _ in range(2):
            for roles, (cost, audit, lines) in list(ways.items()):
                for role in ("user", "assistant"):
                    put(ways, roles + role[0], cost + 3, audit + "I", f"{lines}{role}:\n")
        return ways

    def put(ways, roles, cost, audit, lines):
        if re.fullmatch("s?(ua)*u?", roles):
            key = roles if len(roles) < 2 else {"u": "u", "a": "ua"}[roles[-1]]
            ways[key] = min(ways.get(key, (10**9, "", "")), (cost, audit, lines))

    for (_, _, role, text), fault in zip(turns, kinds, strict=True):
        after = {}
        for roles, (cost, audit, lines) in grown(ways).items():
            put(after, roles, cost + 4, audit + "D", lines)
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                put(after, roles + (role[:1] or "?"), cost + more, audit + "K", f"{lines}{role}:{text}\n")
                for new in ("user", "assistant"):
                    put(after, roles + new[0], cost + more + 3, audit + "R", f"{lines}{new}:{text}\n")
        ways = after
    cost, audit, lines = min(v for k, v in grown(ways).items() if k == "" or k[-1] == "a")
    numbers = {t for known, t, _, _ in turns if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256(lines[:-1].encode()).hexdigest()


def some_turns(rng: random.Random, n: int) -> list[tuple]:
    texts = ["Yes.", "No!", "And then", " ", "", "Why?\n", "Is that so? ", "é"]
    return [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", "tool", "user", "assistant", ""]),
             rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.") for _ in range(n)]


@pytest.mark.parametrize("batch", [10_000, 7])
def test_repairs_are_the_cheapest(spark, batch):
    """With batches of seven turns, most conversations are divided into several blocks."""
    rng = random.Random(5)
    conversations = {i: some_turns(rng, rng.choice([1, 2, 3, 5, 9, 40])) for i in range(150)}
    rows = [(i, t, r, x, "b", 1) for i, turns in conversations.items() for t, r, x in turns]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        found = repair_report(repair(spark, spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(conversations)
    assert {r.conv_id: tuple(r)[1:] for r in found} == {i: cheapest(turns) for i, turns in conversations.items()}


def test_nulls_equal_turns_and_no_turns(spark):
    rows = [(None, 1, "user", "Hello.", None, None), (None, 2, "assistant", "Hello.", None, None),
            (1, None, None, None, None, None), *[(2, 1, "user", "Again.", None, None)] * 50,
            (2, 2, "assistant", "Stop.", None, None)]
    repaired = repair(spark, spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: r for r in repair_report(repaired).collect()}
    assert (found[None].audit, found[1].audit, found[1].blank) == ("KK", "D", 1)
    assert (found[2].audit, found[2].duplicate) == ("K" + "D" * 49 + "K", 49)
    turns = repaired_turns(repaired).where("conv_id = 2").orderBy("block", "place").select("role", "text").collect()
    assert [tuple(t) for t in turns] == [("user", "Again."), ("assistant", "Stop.")]
    assert repair_report(repair(spark, spark.createDataFrame([], SCHEMA))).count() == 0
