"""Conversation repair against a plain search.  The turns are made up."""

import hashlib
import random

import pytest

from courtside.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, tuple]:
    """(cost, edits, lines) by all edits of the last turn, then of the last two, and
    so on.  A key is the end of the roles so far: none, s, u or a."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def with_insertions(best: dict) -> dict:
        for _ in range(3):
            for end, nexts in follows.items():
                for new in nexts.replace("s", ""):
                    if new in best:
                        cost, edits, lines = best[new]
                        best[end] = min(best.get(end, (99999,)), (cost + 3, "I" + edits, (f"{names[new]}:", *lines)))
        return best

    best = with_insertions({"": (0, "", ()), "a": (0, "", ())})
    for (role, text), fault in reversed(list(zip(turns, faults, strict=True))):
        ways: dict = {}
        for end, nexts in follows.items():
            cost, edits, lines = best[end]
            options = [(cost + 4, "D" + edits, lines)]
            if fault in ("", "truncated"):
                for edit, new in (("K", role), ("R", "user"), ("R", "assistant")):
                    if new and new[0] in nexts:
                        cost, edits, lines = best[new[0]]
                        options.append((cost + 3 * (edit == "R") + 3 * (fault != ""), edit + edits, (f"{new}:{text}", *lines)))
            ways[end] = min(options)
        best = with_insertions(ways)
    return best[""]


def plain_report(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    turns = [(role or "", text or "") for _, role, text in rows]
    faults = [
        "blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in turns[:i] else "" if text.strip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"
        for i, (role, text) in enumerate(turns)
    ]
    cost, audit, lines = cheapest(turns, faults)
    known = {turn for turn, *_ in rows if turn is not None}
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("block_turns", [1, 3, 256])
def test_repairs_equal_a_plain_search(spark, block_turns):
    rng = random.Random(block_turns)
    rows = []
    for conv in [None, *range(60)]:
        for _ in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conv, rng.choice([None, *range(12)]), role, rng.choice(["Yes.", "No!", "cut", "", " ", None, "Why? ", f"Turn {rng.random()}."]), "x"))
    repaired = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), block_turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_reports(repaired).collect()}
    own: dict = {}
    for conv, *turn, _ in rows:
        own.setdefault(conv, []).append(tuple(turn))
    assert found == {conv: plain_report(turns) for conv, turns in own.items()}
    lines: dict = {conv: [] for conv in own}
    for r in repair.repaired_turns(repaired).orderBy("part", "block", "place").collect():
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert {c: hashlib.sha256("\n".join(text).encode()).hexdigest() for c, text in lines.items()} == {c: r[-1] for c, r in found.items()}


def test_one_long_conversation_is_spread_over_tasks(spark):
    turns = spark.range(6000).selectExpr("1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repaired = repair.repair_conversations(turns, 100)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert repaired.select("part").distinct().count() > 1
    report = repair.repair_reports(repaired).first()
    assert (report["cost"], report["audit"]) == (0, "K" * 6000)


def test_no_conversations(spark):
    assert repair.repair_reports(repair.repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
