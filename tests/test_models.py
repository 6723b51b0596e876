"""Invariants of the fitted feature space and the ten runs, on the smallest tables."""

from __future__ import annotations

import bz2
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tarmac.plans import modelling_table as mt
from tarmac.plans import pipeline
from tarmac.plans.flight_schema import FLIGHT_COLUMNS, FORBIDDEN_COLUMNS, HEADER_LINE, LABEL
from tarmac.plans.models import ALGORITHM_NAMES, RUNS, SELECTION_NAMES, ModelRuns
from tarmac.workspace import completed_attempt
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    flights = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flights.parquet"))
    work = tempfile.mkdtemp(prefix="tarmac-models-")
    got = pipeline.model_inputs(flights, work)
    got.runs.ensure()
    return got, work


def test_split_is_disjoint_and_complete(inputs):
    got, _ = inputs
    sides = {r["split"]: r["rows"] for r in pipeline.split_counts(got.encoded).collect()}
    assert set(sides) == {"train", "test"}
    assert sides["train"] + sides["test"] == got.modelling.count()


def test_vectors_are_l1_normalised_and_label_free(inputs):
    got, _ = inputs
    norms = got.encoded.select(F.aggregate(vector_to_array("normFeatures"), F.lit(0.0), lambda a, x: a + F.abs(x)).alias("s"))
    bad = norms.where(~((F.abs(F.col("s") - 1.0) < 1e-9) | (F.col("s") == 0.0))).count()
    assert bad == 0
    named = {r["column"] for r in got.space.layout_df.collect()}
    assert LABEL not in named and not named & set(FORBIDDEN_COLUMNS)
    assert got.space.width == got.space.layout_df.count()


def test_selections_are_nested(inputs):
    got, _ = inputs
    s = {m: set(v) for m, v in got.space.selections.items()}
    assert s["fwe"] <= s["fdr"] <= s["fpr"]


def test_leaderboard_has_the_ten_runs(inputs):
    got, _ = inputs
    rows = got.runs.leaderboard().collect()
    labels = {f"{ALGORITHM_NAMES[a]} - {SELECTION_NAMES[s]} Selection" for a, s in RUNS}
    assert {r["Algorithm"] for r in rows} == labels and len(rows) == 10
    for r in rows:
        assert r["RMSE"] is None or r["RMSE"] >= 0
        assert r["R2"] is None or r["R2"] <= 1


def test_trees_respect_default_limits(inputs):
    got, _ = inputs
    for r in got.runs.decision_tree_regression().collect():
        assert r["leaves"] is None or (1 <= r["leaves"] <= 32 and r["depth"] <= 5)
    for r in got.runs.random_forest_regression().collect():
        assert r["trees"] in (None, 20) and (r["max_depth"] is None or r["max_depth"] <= 5)


def test_grid_scores_choose_the_minimum(inputs):
    got, _ = inputs
    grid = got.runs.grid_scores().collect()
    assert len(grid) == 26
    chosen = {(r["selection"], r["reg_param"], r["elastic_net_param"]) for r in got.runs.linear_regression_cv().collect()}
    for sel in ("fpr", "fdr", "fwe"):
        points = [r for r in grid if r["algorithm"] == "lr" and r["selection"] == sel]
        best = min(points, key=lambda r: r["avg_rmse"])
        assert (sel, best["reg_param"], best["elastic_net_param"]) in chosen


def test_every_run_scores_the_same_test_rows(inputs):
    got, _ = inputs
    n_test = got.encoded.where(F.col("split") == "test").count()
    counts = {(r["algorithm"], r["selection"]): r["count"] for r in got.runs.heldout_predictions().groupBy("algorithm", "selection").count().collect()}
    assert set(counts.values()) == {n_test}


def test_finished_runs_are_not_refitted(inputs, monkeypatch):
    got, work = inputs
    again = ModelRuns(got.runs.spark, got.encoded, got.space, os.path.join(work, "runs"))

    def refuse(*_):
        raise AssertionError("a finished run was fitted again")

    monkeypatch.setattr(again, "_fit", refuse)
    assert again.leaderboard().count() == 10


def test_ols_matches_numpy(spark, inputs):
    got, _ = inputs
    pdf = got.modelling.select(LABEL, "DepDelay", "TaxiOut", "Distance").toPandas().astype(float)
    X = np.column_stack([np.ones(len(pdf)), pdf["DepDelay"], pdf["TaxiOut"], pdf["Distance"]])
    beta, *_ = np.linalg.lstsq(X, pdf[LABEL].to_numpy(), rcond=None)
    row = mt.ols_numeric_baseline(got.modelling).collect()[0]
    for ours, ref in zip([row["intercept"], row["b_dep_delay"], row["b_taxi_out"], row["b_distance"]], beta):
        assert math.isclose(ours, ref, rel_tol=1e-6, abs_tol=1e-9)


def test_f_scores_match_dense_brute_force(inputs):
    got, _ = inputs
    pdf = got.encoded.select(LABEL, vector_to_array("normFeatures").alias("v")).toPandas()
    X = np.array(pdf["v"].tolist())
    y = pdf[LABEL].to_numpy(dtype=float)
    scores = {r["position"]: r for r in got.space.scores.collect()}
    n = len(y)
    for j in range(X.shape[1]):
        x = X[:, j]
        row = scores[j]
        if np.var(x) == 0:
            assert row["r"] is None
            continue
        r = float(np.corrcoef(x, y)[0, 1])
        assert math.isclose(row["r"], r, rel_tol=1e-6, abs_tol=1e-9)
        if abs(r) < 1:
            assert math.isclose(row["f"], r * r / (1 - r * r) * (n - 2), rel_tol=1e-5, abs_tol=1e-9)


def test_selections_match_spark_selector(inputs):
    from pyspark.ml.feature import UnivariateFeatureSelector

    got, _ = inputs
    for mode in ("fpr", "fdr", "fwe"):
        sel = UnivariateFeatureSelector(featuresCol="normFeatures", labelCol=LABEL, outputCol="s", selectionMode=mode)
        sel.setFeatureType("continuous").setLabelType("continuous").setSelectionThreshold(0.05)
        theirs = set(sel.fit(got.encoded).selectedFeatures)
        assert set(got.space.selections[mode]) == theirs


def test_small_subsets_keep_ten_rows(spark):
    flights = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flights.parquet"))
    top = flights.groupBy("UniqueCarrier").count().orderBy(F.desc("count"), "UniqueCarrier").first()[0]
    # One carrier on one weekday: two text columns hold a single category.
    one_carrier = flights.where((F.col("UniqueCarrier") == top) & (F.col("DayOfWeek") == "3"))
    tiny = spark.createDataFrame(
        flights.orderBy("Year", "Month", "DayofMonth", "FlightNum", "TailNum", "DepTime").limit(12).collect(), flights.schema
    )
    for subset in (one_carrier, tiny):
        got = pipeline.model_inputs(subset, tempfile.mkdtemp(prefix="tarmac-subset-"))
        rows = {r["Algorithm"]: r for r in got.runs.leaderboard().collect()}
        assert len(rows) == 10
        for algorithm, selection in RUNS:
            r = rows[f"{ALGORITHM_NAMES[algorithm]} - {SELECTION_NAMES[selection]} Selection"]
            assert (r["RMSE"] is None) == (not got.space.selections[selection])


def test_a_run_that_cannot_be_fitted_leaves_the_others(inputs, monkeypatch, tmp_path):
    from tarmac.plans import models

    got, _ = inputs
    monkeypatch.setattr(models, "GLR_MAX_FEATURES", 0)
    monkeypatch.setattr(models, "RUNS", [("glr", "fwe"), ("dt", "fwe")])
    runs = ModelRuns(got.runs.spark, got.encoded, got.space, str(tmp_path / "runs"))
    wide = runs.summaries(models.RUNS).collect()
    assert [r["rmse"] is None for r in wide] == [True, bool(not got.space.selections["fwe"])]
    assert len(runs.spark.read.json(runs.spark.sparkContext.parallelize([wide[0]["grid"]])).collect()) == 2
    if got.space.selections["fwe"]:
        with pytest.raises(models.GlrTooWide):
            runs.glm_regression_fwe()


def test_glm_predictions_equal_a_ridge_solution(inputs):
    got, _ = inputs
    train, test = got.runs.data("fwe")
    side = lambda rows: tuple(map(np.array, zip(*((r.x, float(r[LABEL])) for r in rows.select(vector_to_array("features").alias("x"), LABEL).collect()))))
    (x, y), (x_test, y_test) = side(train), side(test)
    reg = float(next(r.value for r in got.runs.best_params().collect() if (r.algorithm, r.param) == ("glr", "regParam")))
    spread = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    z = (x - x.mean(axis=0)) / spread
    weights = np.linalg.solve(z.T @ z / len(z) + reg / y.std() * np.eye(z.shape[1]), z.T @ (y - y.mean()) / len(z))
    want = (x_test - x.mean(axis=0)) / spread @ weights + y.mean()
    rows = got.runs.predictions([("glr", "fwe")]).collect()
    assert sorted(r.prediction for r in rows) == pytest.approx(sorted(want), abs=1e-5)
    assert sorted(r[LABEL] for r in rows) == sorted(y_test)


def test_winning_parameters(inputs):
    got, _ = inputs
    rows = {}
    for r in got.runs.best_params().collect():
        rows.setdefault((r.algorithm, r.selection), {})[r.param] = r.value
    assert set(rows) == set(RUNS)
    tree = {"maxDepth": "5", "maxBins": "32"}
    for (algorithm, _), found in rows.items():
        if algorithm in ("lr", "glr"):
            assert found.pop("regParam") in ("0.1", "0.01")
        if algorithm == "lr":
            assert found.pop("elasticNetParam") in ("1", "1.0", "0.8", "0.5")
        assert found == {"lr": {"maxIter": "10"}, "glr": {"maxIter": "10", "family": "gaussian", "link": "identity"}, "dt": tree, "rf": tree | {"numTrees": "20"}}[algorithm]


def test_leaderboard_from_plain_and_compressed_files(spark, tmp_path):
    flights = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flights.parquet")).select(*FLIGHT_COLUMNS)
    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in FLIGHT_COLUMNS])
    lines = [r[0] for r in flights.select(line).collect()]
    plain, packed = tmp_path / "2021.csv", tmp_path / "2022.csv.bz2"
    plain.write_text("\n".join([HEADER_LINE, *lines[::2]]) + "\n")
    packed.write_bytes(bz2.compress(("\n".join([HEADER_LINE, *lines[1::2]]) + "\n").encode()))
    board = pipeline.leaderboard_from_files(spark, [str(plain), str(packed)], str(tmp_path / "work"))
    assert board.columns == ["Algorithm", "RMSE", "R2"] and board.count() == 10
    kept = spark.read.parquet(completed_attempt(spark, str(tmp_path / "work" / "typed")))
    assert kept.count() == len(lines)
    again = pipeline.leaderboard_from_files(spark, [str(plain), str(packed)], str(tmp_path / "work"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, board.collect()))
