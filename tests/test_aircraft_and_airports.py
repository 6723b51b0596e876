"""Rotations, inbound delays, level shifts and delay spreading on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans.aircraft import aircraft_rotations, inbound_aircraft_delay
from tarmac.plans.airports import airport_delay_shifts, delay_spreading_airports, level_shifts

FLOWN = "TailNum string, Year string, Month string, DayofMonth string, CRSDepTime string, Origin string, Dest string, ArrDelay int"


def test_rotations(spark):
    rows = [
        (" n1 ", "2021", "3", "7", "2200", "AAA", "BBB", 20),
        ("N1", "2021", "3", "8", "30", "BBB", "CCC", 15),
        ("N1", "2021", "3", "8", "830", "DDD", "AAA", 40),
        ("N1", "2021", "3", "8", "1631", "AAA", "BBB", None),
        ("N2", "2021", "2", "29", "900", "AAA", "BBB", 1),
        ("N2", "2021", "2", "28", "2400", "AAA", "BBB", 1),
        ("UNKNOW", "2021", "2", "28", "900", "AAA", "BBB", 1),
        (None, "2021", "2", "28", "900", "AAA", "BBB", 1),
    ]
    got = aircraft_rotations(spark.createDataFrame(rows, FLOWN)).orderBy("first_date", "first_clock").collect()
    assert [tuple(r) for r in got] == [
        ("N1", dt.date(2021, 3, 7), "22:00", 3, "AAA", "AAA", 1, 2),
        ("N1", dt.date(2021, 3, 8), "16:31", 1, "AAA", "BBB", 0, 0),
    ]


def test_inbound_delay_equals_a_search(spark):
    r, day = random.Random(5), dt.datetime(2024, 1, 1)
    deps = [(i, day + dt.timedelta(minutes=r.randint(0, 60)), r.choice(["a", "B", "b ", "0", None])) for i in range(120)]
    arrs = [(r.randint(0, 130), day + dt.timedelta(minutes=r.randint(0, 60)), r.choice([None, 1, 2, 3])) for _ in range(90)]
    arrs = list({a[0]: a for a in arrs}.values())
    got = inbound_aircraft_delay(
        spark.createDataFrame(deps + deps[:9], "dep_id long, received_at timestamp_ntz, TailNum string"),
        spark.createDataFrame(arrs + arrs[:9], "dep_id long, reported_at timestamp_ntz, ArrDelay int"),
    ).collect()
    tail = {i: (t or "").strip().upper() for i, _, t in deps}
    want = {}
    for i, at, _ in deps:
        known = [(when, j, delay) for j, when, delay in arrs if delay is not None and j != i and tail.get(j) == tail[i] and tail[i] in ("A", "B") and when < at]
        when, j, delay = max(known, default=(None, None, None))
        want[i] = (j, when, delay)
    assert len(got) == len(deps) and {x.dep_id: tuple(x)[1:] for x in got} == want


def test_level_shifts_are_found():
    noise = np.random.default_rng(1).normal(size=300)
    flat = np.concatenate([noise[:150], noise[150:] - (noise[150:].mean() - noise[:150].mean())])
    assert level_shifts(np.array([5.0])) == [(0, 1)] and level_shifts(np.full(9, 2.0)) == [(0, 9)]
    cuts = [a for a, _ in sorted(level_shifts(flat * 0.5 + np.repeat([0, 8, 3], 100)))]
    assert len(cuts) >= 3 and min(abs(c - 100) for c in cuts) <= 2 and min(abs(c - 200) for c in cuts) <= 2


def test_shifts_per_airport(spark):
    days = spark.range(60).select(
        F.lit("2021").alias("Year"), (1 + F.floor(F.col("id") / 28)).cast("string").alias("Month"), (1 + F.col("id") % 28).cast("string").alias("DayofMonth"), F.explode(F.array(F.lit("AAA"), F.lit("BBB"))).alias("Origin"), "id"
    )
    rows = days.withColumn("DepDelay", (F.col("id") % 2 + F.when((F.col("Origin") == "AAA") & (F.col("id") >= 28), 10).otherwise(0)).cast("int"))
    got = {tuple(r)[:4] for r in airport_delay_shifts(rows.union(rows)).collect()}
    assert got == {
        ("AAA", dt.date(2021, 1, 1), dt.date(2021, 1, 28), 28),
        ("AAA", dt.date(2021, 2, 1), dt.date(2021, 3, 4), 32),
        ("BBB", dt.date(2021, 1, 1), dt.date(2021, 3, 4), 60),
    }


def test_scores_solve_the_equations(spark):
    r = random.Random(9)
    rows = [(r.choice("ABCDE"), r.choice("ABCDEFG"), r.choice([None, -5, 0, 10, 90])) for _ in range(300)] + [("A", "Z", -3)]
    table = spark.createDataFrame(rows, "Origin string, Dest string, ArrDelay int")
    got = {x.airport: x for x in delay_spreading_airports(table).collect()}
    names = sorted(got)
    w = np.zeros((len(names), len(names)))
    for a, b, delay in rows:
        w[names.index(a), names.index(b)] += max(delay or 0, 0)
    into = w.sum(axis=0)
    share = np.where(into > 0, w / np.where(into > 0, into, 1), 1 / len(names))
    score = np.linalg.solve(np.eye(len(names)) - 0.85 * share, np.full(len(names), 0.15 / len(names)))
    assert [got[a].score for a in names] == pytest.approx(score, rel=1e-7) and sum(score) == pytest.approx(1)
    assert [got[a].sent_minutes for a in names] == w.sum(axis=1).tolist() and [got[a].received_minutes for a in names] == into.tolist()
    assert delay_spreading_airports(table.limit(0)).count() == 0
