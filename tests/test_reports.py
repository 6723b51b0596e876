"""Reports without a DuckDB statement, checked against direct computations."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tarmac.plans import jobs
from tarmac.plans import modelling_table as mt
from tarmac.plans.flight_schema import NUMERIC_COLUMNS
from tests.conftest import data_dir


def test_sketch_quartiles_stay_within_the_rank_bound(spark):
    d = data_dir("sf0.01")
    table = jobs.modelling(spark, d)
    n = table.count()
    got = {r["column"]: r for r in mt.approx_quartiles(table).collect()}
    for c in NUMERIC_COLUMNS:
        values = sorted(r[0] for r in table.select(c).collect())
        for p, q in ((0.25, got[c]["q1"]), (0.75, got[c]["q3"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, f"{c}: {q} is not a data value"
            assert min(abs(r - p * n) for r in ranks) <= 0.001 * n + 1
        iqr = got[c]["q3"] - got[c]["q1"]
        assert math.isclose(got[c]["lower"], got[c]["q1"] - 1.5 * iqr)


def test_split_sides_are_within_the_binomial_bound(spark):
    sides = {r["split"]: r["rows"] for r in jobs.train_test_split(spark, data_dir("sf0.01")).collect()}
    n = sides["train"] + sides["test"]
    assert n == jobs.modelling(spark, data_dir("sf0.01")).count()
    assert abs(sides["test"] - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1


def test_selected_names_follow_layout_and_scores(spark):
    d = data_dir("sf0.01")
    names = jobs.selected_feature_names(spark, d)
    layout = {r["position"]: (r["column"], r["value"]) for r in jobs.feature_layout(spark, d).collect()}
    summary = {r["mode"]: r["n_selected"] for r in jobs.selection_summary(spark, d).collect()}
    rows = names.collect()
    for r in rows:
        assert layout[r["position"]] == (r["column"], r["value"])
        assert r["p_value"] is not None and r["p_value"] < 0.05
    for mode in ("fpr", "fdr", "fwe"):
        assert sum(1 for r in rows if r["mode"] == mode) == summary[mode]


def test_label_can_be_left_unimputed(spark):
    flights = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flights.parquet"))
    full, fills = mt.prepare(flights)
    kept, _ = mt.prepare(flights, impute_label=False)
    missing = mt.prefill_table(flights).where(F.col("ArrDelay").isNull()).count()
    assert kept.count() == full.count() - missing
    assert kept.where(F.col("ArrDelay").isNull()).count() == 0
