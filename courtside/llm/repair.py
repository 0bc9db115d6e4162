"""Cheapest repair of broken chat conversations.

A sound conversation is empty, or an optional system turn followed by pairs of user
and assistant turns.  Every turn can be kept, given the role that is due, or deleted,
and a turn with an empty text can be inserted anywhere.  A repair is the lightest
derivation of the whole conversation from such deductions, found with Knuth's
generalisation of Dijkstra's algorithm.

Conversations are cut into blocks of turns, so that a very long one is spread over
tasks.  Each block gets its lightest repair for every state in which it may be
entered and left; chaining those gives the repair of the conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtside.operators.commands import materialize

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
#: What a truncated turn adds unless it is deleted.
TRUNCATED = 3
#: A block ends at this many turns or characters.
BLOCK_TURNS, BLOCK_CHARS = 256, 1 << 20

#: States: nothing yet, after the system turn, after a user turn, after a whole pair.
START, OPENED, ASKED, ANSWERED = range(4)
_DUE = {START: "u", OPENED: "u", ASKED: "a", ANSWERED: "u"}
_AFTER = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
#: Edits that end a conversation from each state.
_CLOSING = {START: "", OPENED: "II", ASKED: "I", ANSWERED: ""}
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}

#: A turn as the repair sees it: role initial, whether it must go, whether it is truncated.
Turn = tuple[str, bool, bool]


@lru_cache(maxsize=20_000)
def lightest_repairs(turns: tuple[Turn, ...]) -> dict[tuple[int, int], tuple[int, str]]:
    """(cost, audit) of the best repair of a block for every (entry, exit) state
    that has one; the audit holds one initial for each edit.

    An item says how the rest of the block is repaired from a turn and a state on.
    Rules put one edit before it.  Weights are compared by cost, turns used and
    audit: every rule makes an item heavier and keeps the order of items, so an
    item popped from the agenda is final.  Insertions stand before a turn of the
    block, never at its end, so that no audit is the start of another."""
    best = {}
    for leave in _DUE:
        agenda = [(0, 0, "", leave)]
        final: set[tuple[int, int]] = set()
        while agenda:
            cost, used, audit, state = heapq.heappop(agenda)
            if (used, state) in final:
                continue
            final.add((used, state))
            if used == len(turns):
                best[state, leave] = cost, audit
            initial, gone, cut = turns[-1 - used] if used < len(turns) else ("", True, False)
            for before, due in _DUE.items():
                fits = _AFTER[before, due] == state
                if fits and used:
                    heapq.heappush(agenda, (cost + INSERT, used, "I" + audit, before))
                if used == len(turns):
                    continue
                if before == state:
                    heapq.heappush(agenda, (cost + DELETE, used + 1, "D" + audit, before))
                if not gone and _AFTER.get((before, initial)) == state:
                    heapq.heappush(agenda, (cost + KEEP + TRUNCATED * cut, used + 1, "K" + audit, before))
                if not gone and fits:
                    heapq.heappush(agenda, (cost + REROLE + TRUNCATED * cut, used + 1, "R" + audit, before))
    return best


def apply_edits(state: int, audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The (role, text) turns that the edits of ``audit`` make of ``turns``."""
    rest, repaired = iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = _ROLES[_DUE[state]]
        state = _AFTER[state, role[:1]]
        repaired.append((role, text))
    return repaired


_FAULTS = ("blank", "duplicate", "truncated")
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "known_turns")
_BLOCK = (
    "part int, block long, roles array<string>, texts array<string>, "
    "routes array<struct<enter: int, leave: int, cost: long, audit: string>>, opens string, closes string, "
    "first_turn long, last_turn long, blank long, duplicate long, truncated long, illegal long, known_turns long"
)
#: Rows handed to Spark at once.
_OUT_ROWS = 2_000


def _arrow(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = _OUT_ROWS) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _summed(rows: list[dict], part: int, number: int) -> dict:
    """One block: its turns, faults and routes."""
    initials = [row["role"][:1] for row in rows]
    faults = [row["fault"] for row in rows]
    turns = [row["turn"] for row in rows if row["turn"] is not None]
    seen = tuple((i, fault in ("blank", "duplicate"), fault == "truncated") for i, fault in zip(initials, faults, strict=True))
    return {
        "conv_id": rows[0]["conv_id"], "part": part, "block": number,
        "roles": [row["role"] for row in rows], "texts": [row["text"] for row in rows],
        "routes": [{"enter": a, "leave": b, "cost": cost, "audit": audit} for (a, b), (cost, audit) in lightest_repairs(seen).items()],
        "opens": initials[0], "closes": initials[-1],
        "first_turn": min(turns, default=None), "last_turn": max(turns, default=None),
        "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:], strict=False)),
        "known_turns": sum(row["new_turn"] for row in rows), **{fault: faults.count(fault) for fault in _FAULTS},
    }


def _with_faults(rows: Iterable[dict]) -> Iterator[tuple[dict, bool]]:
    """Ordered turns with their first fault, and whether a conversation starts."""
    last: dict = {}
    for row in rows:
        starts = not last or last["conv_id"] != row["conv_id"]
        same_turn = not starts and last["turn"] == row["turn"]
        repeats = row["said_before"] or (same_turn and (last["role"], last["text"]) == (row["role"], row["text"]))
        row["fault"] = "blank" if row["blank"] else "duplicate" if repeats else "truncated" if row["cut"] else None
        row["new_turn"] = row["turn"] is not None and not same_turn
        yield row, starts
        last = row


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Blocks of all conversations.  No turn number is split between two tasks."""
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    # A struct, because a missing turn number comes first and counts as smallest.
    said_twice = (
        rows.groupBy("conv_id", "role", "digest").agg(F.count("*").alias("times"), F.min(F.struct("turn")).alias("first")).where("times > 1")
        .select(F.col("conv_id").alias("of"), F.col("role").alias("by"), F.col("digest").alias("same"), "first")
    )
    match = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.col("digest") == F.col("same"))
    ordered = (
        rows.join(said_twice, match, "left")
        .select(
            "conv_id", "turn", "role", "text", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("said_before"),
            (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"),
        )
        .repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_BLOCK}"
    arrow_schema = _arrow(schema)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict]:
            part, number, chars = TaskContext.get().partitionId(), 0, 0
            held: list[dict] = []
            for row, starts in _with_faults(_rows(batches)):
                if held and (starts or len(held) >= block_turns or chars >= BLOCK_CHARS):
                    yield _summed(held, part, number)
                    number, held, chars = number + 1, [], 0
                held.append(row)
                chars += len(row["text"])
            if held:
                yield _summed(held, part, number)

        return _batches(found(), arrow_schema)

    return ordered.mapInArrow(cut, schema)


def _best_chain(blocks: Iterable[dict]) -> Iterator[dict]:
    """The lightest way through the blocks of one conversation, from the last block
    to the first: the state each is entered in and its edits.

    For every state only the best way to it is kept, with its place among the
    audits so far; no audit is the start of another, so that place is final."""
    best = {START: (0, 0, None)}
    closes = None
    for block in blocks:
        ways: dict[int, tuple] = {}
        jump = closes is not None and closes + block["opens"] not in _LEGAL
        for route in block["routes"]:
            if route["enter"] in best:
                cost, place, chain = best[route["enter"]]
                way = (cost + route["cost"], place, route["audit"], (chain, block["part"], block["block"], route["enter"], route["audit"], jump))
                if route["leave"] not in ways or way[:3] < ways[route["leave"]][:3]:
                    ways[route["leave"]] = way
        order = sorted(ways, key=lambda state: ways[state][1:3])
        best = {state: (ways[state][0], order.index(state), ways[state][3]) for state in ways}
        closes = block["closes"]
    cost, _, state = min((cost + INSERT * len(_CLOSING[state]), place, state) for state, (cost, place, _) in best.items())
    chain, closing = best[state][2], _CLOSING[state]
    while chain:
        chain, part, number, enter, audit, jump = chain
        yield {"part": part, "block": number, "enter": enter, "audit": audit + closing, "jump": int(jump), "cost": cost}
        cost, closing = 0, ""


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The repaired blocks of every conversation in ``turns`` (conv_id, turn, role,
    text), saved under the work folder; read them with ``repaired_turns`` and
    ``repair_reports``.

    Turns are ordered by number, missing numbers first, ties by role and text.  Null
    roles and texts count as empty, a null conv_id as one conversation.  A turn is
    blank without a visible character, a duplicate if an earlier turn has its role
    and text, truncated if its last visible character isn't one of ``.!?``; the first
    of these counts.  Blank and duplicate turns are deleted.  Keeping costs 0, a new
    role or an insertion 3, a deletion 4, and a truncated turn that stays 3.  Of
    equally cheap repairs the one whose edits' initials (D, I, K, R) sort first wins."""
    blocks = materialize(_blocks(turns, block_turns))

    def chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (step for _, own in groupby(_rows(batches), key=lambda row: row["conv_id"]) for step in _best_chain(own))
        return _batches(chosen, steps_schema)

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("enter", "audit", "roles", "texts")]
            made = [apply_edits(enter, audit, list(zip(roles, texts, strict=True))) for enter, audit, roles, texts in zip(*columns, strict=True)]
            turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            repaired = pa.array([[{"role": role, "text": text} for role, text in rows] for rows in made], turns_type)
            kept = [name for name in batch.schema.names if name not in ("enter", "roles", "texts")]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), repaired], names=[*kept, "repaired"])

    steps = "part int, block long, enter int, audit string, jump long, cost long"
    steps_schema = _arrow(steps)
    slim = blocks.select("conv_id", "part", "block", "routes", "opens", "closes")
    chosen = slim.repartition("conv_id").sortWithinPartitions("conv_id", "part", "block").mapInArrow(chain, steps)
    found = blocks.join(chosen, ["part", "block"]).select(
        "conv_id", "part", "block", "first_turn", "last_turn", *(c for c in _COUNTS if c != "illegal"),
        (F.col("illegal") + F.col("jump")).alias("illegal"), "cost", "audit", "enter", "roles", "texts",
    )
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema if f.name not in ("enter", "roles", "texts"))
    return materialize(found.mapInArrow(edit, f"{kept}, repaired array<struct<role: string, text: string>>"))


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """(conv_id, part, block, place, role, text) of every turn after repair; part,
    block and place give its order in the conversation."""
    return repaired.select("conv_id", "part", "block", F.posexplode("repaired").alias("place", "turn")).select(
        "conv_id", "part", "block", "place", "turn.role", "turn.text"
    )


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: missing turn numbers between its first and
    last (gaps), its faults, neighbouring roles out of order (illegal), the cost and
    edits of its repair, and the SHA-256 of the repaired ``role:text`` lines.

    The digest takes a conversation's blocks in order, in one task that holds one
    batch of them at a time."""
    schema = (
        f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, "
        "illegal long, cost long, audit string, repaired_sha256 string"
    )
    arrow_schema = _arrow(schema)

    def report(conv_id: object, blocks: Iterable[dict]) -> dict:
        digest, lines = hashlib.sha256(), 0
        sums = dict.fromkeys((*_COUNTS, "cost"), 0)
        audits, ends = [], []
        for block in blocks:
            for turn in block["repaired"]:
                digest.update(f"{chr(10) if lines else ''}{turn['role']}:{turn['text']}".encode())
                lines += 1
            for name in sums:
                sums[name] += block[name]
            audits.append(block["audit"])
            ends += [] if block["first_turn"] is None else [block["first_turn"], block["last_turn"]]
            ends = [min(ends), max(ends)] if ends else []
        known = sums.pop("known_turns")
        gaps = ends[1] - ends[0] + 1 - known if ends else 0
        return {"conv_id": conv_id, "gaps": gaps, **sums, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}

    def reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (report(conv_id, own) for conv_id, own in groupby(_rows(batches), key=lambda row: row["conv_id"]))
        return _batches(found, arrow_schema)

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part", "block").mapInArrow(reports, schema)
