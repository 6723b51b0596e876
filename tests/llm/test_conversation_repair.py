"""Conversation repair against a search through all edit lists. The turns are made up for the test."""

import random
import re
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from tarmac.llm.conversation_repair import repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def plain(rows):
    """Cheapest cost, first edits and repaired turns of sorted (role, text) rows, by trying all edits."""
    best, seen, faults = None, set(), []
    for row in rows:
        body = row[1].strip()
        faults.append("blank" if not body else "duplicate" if row in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add(row)
    options = [["D"] if f in ("blank", "duplicate") else ["K", "Ruser", "Rassistant", "D"] for f in faults]
    gaps = ["", "Iuser", "Iassistant", "Iuser Iassistant", "Iassistant Iuser"]
    for chosen in product(*options):
        for new in product(gaps, repeat=len(rows) + 1):
            cost, audit, out = 0, "", []
            for k in range(len(rows) + 1):
                for x in new[k].split():
                    cost, audit, out = cost + 2, audit + "I", [*out, (x[1:], "")]
                if k < len(rows):
                    c = chosen[k]
                    cost += {"K": 0, "R": 2, "D": 3}[c[0]] + (c != "D" and faults[k] == "truncated")
                    audit += c[0]
                    out += [] if c == "D" else [(c[1:] or rows[k][0], rows[k][1])]
            if SOUND.fullmatch("".join(r[:1] or "-" for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, out
    return best, faults


@pytest.mark.parametrize("block_rows", [2000, 2])
def test_repairs_equal_a_full_search(spark, block_rows):
    r = random.Random(3)
    rows = []
    for c in range(60):
        for t in range(r.randint(1, 3)):
            rows.append((c, r.choice([None, t, t, t + 2]), r.choice(["user", "user", "assistant", "assistant", "system", "tool", None]), r.choice(["a b.", "Why?", "cut off", " \n", None])))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("block", F.lit("clash"))
    report, repaired = repair_conversations(table, block_rows=block_rows)
    turns = {}
    for t in sorted(repaired.collect(), key=lambda t: (t.conv_id, t.block, t.place)):
        turns.setdefault(t.conv_id, []).append((t.role, t.text))
    reports = {x.conv_id: x for x in report.collect()}
    ordered = sorted(((c, (t is not None, t or 0), role or "", text or "") for c, t, role, text in rows))
    assert len(reports) == 60
    for c, group in groupby(ordered, key=lambda x: x[0]):
        group = list(group)
        (cost, audit, out), faults = plain([x[2:] for x in group])
        got = reports[c]
        assert (got.cost, got.audit) == (cost, audit) and turns.get(c, []) == out
        assert (got.blank, got.duplicate, got.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        known = {x[1][1] for x in group if x[1][0]}
        assert got.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        roles = [x[2][:1] for x in group]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_one_conversation_over_many_blocks(spark):
    rows = spark.range(9000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    report, repaired = repair_conversations(rows.where("turn not in (4001, 7000)"), block_rows=500)
    got = report.first()
    assert (got.cost, got.gaps, got.illegal, len(got.audit)) == (4, 2, 2, 9000) and got.audit.count("I") == 2
    assert [t.role for t in repaired.orderBy("block", "place").collect()] == ["user", "assistant"] * 4500


def test_no_conversations(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 == repaired.count()
