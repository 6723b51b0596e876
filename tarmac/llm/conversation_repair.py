"""Repair the turn structure of damaged conversations at the lowest cost.

A sound conversation is an optional system turn followed by exchanges of a user
and an assistant turn. Rows may be kept, given the other role, deleted, or new
empty turns inserted. The cheapest way is found as Knuth's lightest derivation:
an item says that the first rows are repaired and which role came last; an item
and an edit of the next row derive another item. Costs and the list of edits
only grow along a derivation, so the item popped first from the agenda is final.

Long conversations are cut into blocks. Each block is solved on its own for
every role that may come before it, in parallel; the blocks' solutions are then
the edits of a second, much shorter derivation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

#: What came last: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
#: The state after a turn whose role starts with this letter.
_NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The only turn that may be inserted, or made of another, in each state.
_FORCED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_LEGAL = {"su", "ua", "au"}
_SPACE = " \t\n\x0b\x0c\r"

Edits = list[list[tuple[int, int, str]]]


def row_edits(initial: str, unusable: bool, truncated: bool) -> Edits:
    """Ways to treat a row, by the state before it: state after it, cost, letter."""
    out: Edits = [[(state, 3, "D")] for state in range(4)]
    for state in range(0 if unusable else 4):
        if state in _NEXT.get(initial, {}):
            out[state].append((_NEXT[initial][state], int(truncated), "K"))
        out[state].append((_FORCED[state], 2 + truncated, "R"))
    return out


def lightest(edits: list[Edits], start: int, inserts: bool, goals: tuple[int, ...] = ()) -> dict[tuple[int, int], tuple[int, str, int]]:
    """Cheapest derivation of each item (rows done, state): cost, letters, state before its last edit.

    Of equal costs the letters that sort first win. Stops at the first item that
    has done all rows in one of the ``goals``, or when nothing is left.
    """
    agenda, final = [(0, 0, "", start, start)], {}
    while agenda:
        cost, done, letters, state, before = heapq.heappop(agenda)
        if (done, state) in final:
            continue
        final[done, state] = cost, letters, before
        if done < len(edits):
            for after, more, letter in edits[done][state]:
                if (done + 1, after) not in final:
                    heapq.heappush(agenda, (cost + more, done + 1, letters + letter, after, state))
        elif state in goals:
            break
        if inserts and (done, _FORCED[state]) not in final:
            heapq.heappush(agenda, (cost + 2, done, letters + "I", _FORCED[state], state))
    return final


def apply_edits(rows: list[dict], state: int, letters: str) -> list[tuple[str, str]]:
    """Role and text of the turns that ``letters`` make of ``rows``."""
    out, left = [], iter(rows)
    for letter in letters:
        row = {"role": "", "text": ""} if letter == "I" else next(left)
        if letter == "D":
            continue
        role = row["role"]
        if letter in "IR":
            role = "user" if _FORCED[state] == USER else "assistant"
        state = _NEXT[role[:1]][state]
        out.append((role, row["text"]))
    return out


_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_PATH = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("cost", pa.int64()), ("letters", pa.string())])
_FACTS = ["blank", "duplicate", "truncated", "illegal", "turns", "first_turn", "last_turn"]
_BLOCK = pa.schema(
    [("conv_id", pa.int64()), ("block", pa.int64()), *((n, pa.int64()) for n in _FACTS), ("first_role", pa.string()), ("last_role", pa.string()), ("paths", pa.list_(_PATH)), ("rows", pa.list_(_TURN))]
)
_BLOCK_SQL = (
    "conv_id long, block long, " + ", ".join(f"{n} long" for n in _FACTS) + ", first_role string, last_role string, "
    "paths array<struct<start: long, end: long, cost: long, letters: string>>, rows array<struct<role: string, text: string>>"
)


def _block(conv_id: int | None, number: int, rows: list[dict], whole: bool) -> dict:
    """Faults and cheapest repairs of neighbouring rows of one conversation; ``whole`` if these are all of its rows."""
    facts, edits, last, letters = dict.fromkeys(_FACTS[:5], 0), [], None, []
    for row in rows:
        body = row["text"].strip(_SPACE)
        same_turn = last is not None and last["turn"] == row["turn"]
        again = row["seen_before"] or (same_turn and last["role"] == row["role"] and last["text"] == row["text"])
        fault = "blank" if not body else "duplicate" if again else "truncated" if body[-1] not in ".!?" else None
        if fault:
            facts[fault] += 1
        facts["turns"] += row["turn"] is not None and not same_turn
        letters.append(row["role"][:1])
        edits.append(row_edits(letters[-1], fault in ("blank", "duplicate"), fault == "truncated"))
        last = row
    facts["illegal"] = sum(a + b not in _LEGAL for a, b in zip(letters, letters[1:]))
    numbers = [r["turn"] for r in rows if r["turn"] is not None]
    facts["first_turn"], facts["last_turn"] = (numbers[0], numbers[-1]) if numbers else (None, None)
    paths = []
    for start in (START,) if whole else range(4):
        final = lightest(edits, start, inserts=True, goals=COMPLETE if whole else ())
        paths += [{"start": start, "end": end, "cost": final[len(rows), end][0], "letters": final[len(rows), end][1]} for end in range(4) if (len(rows), end) in final]
    turns = [{"role": r["role"], "text": r["text"]} for r in rows]
    return {"conv_id": conv_id, "block": number, **facts, "first_role": letters[0], "last_role": letters[-1], "paths": paths, "rows": turns}


def _blocks(block_rows: int, block_chars: int):
    """Cut a sorted partition into blocks of one conversation each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, size, out, held = TaskContext.get().partitionId() << 32, [], 0, [], 0
        alone = False  # whether the rows held are known to start their conversation
        for batch in batches:
            for row in batch.to_pylist():
                ends = bool(rows) and row["conv_id"] != rows[0]["conv_id"]
                if ends or len(rows) >= block_rows or size >= block_chars:
                    out.append(_block(rows[0]["conv_id"], number, rows, whole=alone and ends))
                    number, rows, size, alone, held = number + 1, [], 0, ends, held + size
                rows.append(row)
                size += len(row["text"])
                if held >= block_chars:
                    yield pa.RecordBatch.from_pylist(out, schema=_BLOCK)
                    out, held = [], 0
        if rows:
            out.append(_block(rows[0]["conv_id"], number, rows, whole=False))
        yield pa.RecordBatch.from_pylist(out, schema=_BLOCK)

    return run


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second derivation: one solution for each conversation from those of its blocks."""
    for batch in batches:
        out = []
        for conv in batch.to_pylist():
            blocks = conv["blocks"]
            edits: list[Edits] = [[[(p["end"], p["cost"], p["letters"]) for p in b["paths"] if p["start"] == s] for s in range(4)] for b in blocks]
            final = lightest(edits, START, inserts=False, goals=COMPLETE)
            state = next(s for n, s in reversed(final) if n == len(blocks))
            cost, audit, _ = final[len(blocks), state]
            parts = []
            for k in range(len(blocks), 0, -1):
                before = final[k, state][2]
                letters = final[k, state][1][len(final[k - 1, before][1]) :]
                parts.append({"block": blocks[k - 1]["block"], "start": before, "letters": letters})
                state = before
            edges = [a["last_role"] + b["first_role"] not in _LEGAL for a, b in zip(blocks, blocks[1:])]
            turns = [b for b in blocks if b["turns"]]
            shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(turns, turns[1:]))
            gaps = turns[-1]["last_turn"] - turns[0]["first_turn"] + 1 - sum(b["turns"] for b in turns) + shared if turns else 0
            counts = {n: sum(b[n] for b in blocks) for n in _FACTS[:4]}
            counts["illegal"] += sum(edges)
            out.append({"conv_id": conv["conv_id"], "gaps": gaps, **counts, "cost": cost, "audit": audit, "parts": parts})
        yield pa.RecordBatch.from_pylist(out, schema=_REPORT)


_PART = pa.struct([("block", pa.int64()), ("start", pa.int64()), ("letters", pa.string())])
_REPORT = pa.schema(
    [("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", *_FACTS[:4], "cost")), ("audit", pa.string()), ("parts", pa.list_(_PART))]
)
_REPORT_SQL = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "parts array<struct<block: long, start: long, letters: string>>"
)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for b in batch.to_pylist():
            turns = apply_edits(b["rows"], b["start"], b["letters"])
            out += [{"conv_id": b["conv_id"], "block": b["block"], "place": k, "role": r, "text": t} for k, (r, t) in enumerate(turns)]
        schema = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def repair_conversations(turns: DataFrame, block_rows: int = 2000, block_chars: int = 4 << 20) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (``conv_id, turn, role, text``; other columns are ignored).

    Rows are taken by turn, nulls first, ties by role and text. A row is blank
    (nothing but white space), else a duplicate (role and text seen earlier in
    its conversation), else truncated (no ``.``, ``!`` or ``?`` at its end).
    Blank and duplicate rows must go; keeping a truncated one costs 1. Deleting
    costs 3, another role or a new empty turn 2. Null roles and texts are read
    as empty; rows without ``conv_id`` are one conversation.

    Returns two tables. One row per conversation: ``gaps`` (turn numbers
    missing between the first and the last), the faults, ``illegal``
    (neighbouring roles that may not follow each other), ``cost`` and ``audit``,
    the edits in order: K kept, R other role, D deleted, I inserted. And the
    repaired turns, in order of ``block, place``.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    rows = rows.withColumn("body", F.md5(F.concat_ws("\n", "role", "text")))
    seen = rows.groupBy("conv_id", "body").agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first")).where("n > 1")
    same = F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.body") == F.col("b.body"))
    later = (F.col("a.turn") > F.col("b.first.turn")) | (F.col("b.first").isNotNull() & F.col("b.first.turn").isNull() & F.col("a.turn").isNotNull())
    flagged = rows.alias("a").join(seen.alias("b"), same, "left").select("a.conv_id", "a.turn", "a.role", "a.text", F.coalesce(later, F.lit(False)).alias("seen_before"))
    order = ["conv_id", "turn", "role", "text"]
    blocks = stored(flagged.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks(block_rows, block_chars), _BLOCK_SQL), "conversation-blocks")
    facts = F.struct("block", *_FACTS, "first_role", "last_role", "paths")
    reports = stored(blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(facts)).alias("blocks")).mapInArrow(_join_blocks, _REPORT_SQL), "conversation-repairs")
    parts = reports.select(F.explode("parts").alias("part")).select("part.*")
    repaired = blocks.select("conv_id", "block", "rows").join(parts, "block").mapInArrow(_repaired, "conv_id long, block long, place long, role string, text string")
    return reports.drop("parts"), repaired
