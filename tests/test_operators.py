"""Operators on small tables built here, odd rows included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators import cleaning, encoding, imputation, modeling, profiling, selection


def test_cancellation_and_duration_filters_drop_nulls(spark):
    df = spark.createDataFrame(
        [(0, 10), (1, 10), (None, 10), (0, 0), (0, -5), (0, None)], "Cancelled int, CRSElapsedTime int"
    )
    kept = cleaning.keep_positive(cleaning.keep_equal(df, "Cancelled", 0), "CRSElapsedTime").collect()
    assert [tuple(r) for r in kept] == [(0, 10)]


def test_dedup_after_dropping_a_column_collapses_rows(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), (None, None, "z"), (None, None, "w")], "k string, v int, t string")
    assert cleaning.dedup_rows(df.drop("t")).count() == 2
    rep = cleaning.repeated_records(df.drop("t")).collect()
    assert sorted(((r["k"], r["copies"]) for r in rep), key=str) == sorted([("a", 2), (None, 2)], key=str)


def test_correlation_with_nulls_as_zero_or_dropped(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None)], "x double, y double")
    row = profiling.correlations(df, [("x", "y")]).collect()[0]
    assert math.isclose(row["r_zero"], -0.5, abs_tol=1e-12)
    assert math.isclose(row["r_drop"], 1.0, abs_tol=1e-12)


def test_correlation_is_null_for_constant_or_tiny_input(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert profiling.correlations(df, [("x", "y")]).collect()[0]["r_drop"] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert profiling.correlations(one, [("x", "y")]).collect()[0]["r_zero"] is None


def test_truncated_mean_fill_goes_toward_zero(spark):
    df = spark.createDataFrame([(1, -1), (2, -2), (4, -5), (None, None)], "a int, b int")
    fills = imputation.collect_fills(imputation.truncated_mean_fills(df, ["a", "b"]), ["a", "b"])
    assert fills == {"a": 2, "b": -2}


def test_text_fill_mode_and_max(spark):
    df = spark.createDataFrame([("a",), ("a",), ("z",), (None,)], "c string")
    mode = imputation.text_fills(df, ["c"], "mode").collect()[0]
    assert (mode["fill_value"], mode["n_filled"]) == ("a", 1)
    assert imputation.text_fills(df, ["c"], "max").collect()[0]["fill_value"] == "z"
    ties = spark.createDataFrame([("b",), ("a",), ("b",), ("a",)], "c string")
    assert imputation.text_fills(ties, ["c"], "mode").collect()[0]["fill_value"] == "a"
    nulls = spark.createDataFrame([(None,), (None,)], "c string")
    assert imputation.text_fills(nulls, ["c"], "mode").collect()[0]["fill_value"] is None


def test_exact_quartiles_and_fences(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 9)], "v int")
    q = profiling.iqr_fences(profiling.exact_quartiles(df, ["v"])).collect()[0]
    assert (q["q1"], q["q3"], q["lower"], q["upper"]) == (2.0, 6.0, -4.0, 12.0)


@pytest.mark.parametrize("n", [1, 2, 4, 5, 10, 11, 13])
def test_exact_quartiles_are_ceiling_ranks(spark, n):
    values = [(i * 7) % n for i in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    q = profiling.exact_quartiles(df, ["v"]).collect()[0]
    s = sorted(values)
    assert q["q1"] == s[math.ceil(0.25 * n) - 1] and q["q3"] == s[math.ceil(0.75 * n) - 1]


def test_outliers_strictly_outside_fences(spark):
    df = spark.createDataFrame([(v,) for v in [-5, -4, 1, 2, 3, 12, 13, 13]], "v int")
    fences = {"v": (-4.0, 12.0)}
    assert sorted(tuple(r) for r in profiling.outlier_values(df, fences).collect()) == [("v", -5, 1), ("v", 13, 2)]
    assert profiling.outlier_counts(df, fences).collect()[0]["outliers"] == 3


def test_category_index_and_one_hot_with_dropped_last(spark):
    df = spark.createDataFrame([("b", 1.0), ("b", 1.0), ("a", 1.0), ("c", 1.0)], "k string, x double")
    index = encoding.category_index(df, ["k"])
    assert sorted((r["value"], r["idx"]) for r in index.collect()) == [("a", 1), ("b", 0), ("c", 2)]
    layout = encoding.fit_layout(index, [], ["k"])
    model = encoding.encoder_model(layout, "v")
    unseen = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 1.0), ("zz", 1.0)], "k string, x double")
    vecs = [r["v"].toArray().tolist() for r in model.transform(unseen).collect()]
    assert vecs == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]
    lay = sorted(tuple(r) for r in encoding.feature_layout(index, [], ["k"]).collect())
    assert lay == [(0, "k", "b"), (1, "k", "a")]


def test_l1_normalisation_of_rows(spark):
    df = spark.createDataFrame([(-2.0, 6.0, 2.0, "x")], "a double, b double, c double, k string")
    index = encoding.category_index(df, ["k"])
    layout = encoding.fit_layout(index, ["a", "b", "c"], ["k"])
    v = encoding.encoder_model(layout, "v").transform(df).collect()[0]["v"].toArray().tolist()
    assert [round(x, 12) for x in v] == [-0.2, 0.6, 0.2]
    zero = spark.createDataFrame([(0.0, 0.0, 0.0, "x")], "a double, b double, c double, k string")
    assert encoding.encoder_model(layout, "v").transform(zero).collect()[0]["v"].toArray().tolist() == [0.0, 0.0, 0.0]


def test_sparse_entries_skip_last_and_unseen_categories(spark):
    train = spark.createDataFrame([("b",), ("b",), ("a",), ("c",)], "k string").withColumn("x", F.lit(2.0))
    layout = encoding.fit_layout(encoding.category_index(train, ["k"]), ["x"], ["k"])
    rows = spark.createDataFrame([(1, "b", 3.0), (2, "c", -1.0), (3, "new", 0.0), (4, "a", 0.0)], "id long, k string, x double")
    got = sorted(tuple(r) for r in encoding.sparse_entries(rows, layout, ["id"]).collect())
    assert got == [(1, 0, 0.75), (1, 1, 0.25), (2, 0, -1.0), (4, 2, 1.0)]


def test_metrics_of_reversed_predictions(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)], "y double, p double")
    m = modeling.regression_metrics(df, "y", "p").collect()[0]
    assert math.isclose(m["rmse"], math.sqrt(8 / 3)) and math.isclose(m["r2"], -3.0)
    const = spark.createDataFrame([(1.0, 3.0), (1.0, 2.0)], "y double, p double")
    assert modeling.regression_metrics(const, "y", "p").collect()[0]["r2"] is None


def test_selectors_against_brute_force(spark):
    pvals = [0.001, 0.2, 0.04, None, 0.0001, 0.03, 0.049, 0.01, 0.5, 0.0001]
    scores = spark.createDataFrame([(i, p) for i, p in enumerate(pvals)], "position int, p_value double")
    m, alpha = 12, 0.05
    got = {}
    for r in selection.select_positions(scores, m, alpha).collect():
        got.setdefault(r["mode"], set()).add(r["position"])
    valid = sorted((p, i) for i, p in enumerate(pvals) if p is not None)
    cut = max([k for k, (p, _) in enumerate(valid, start=1) if p <= alpha * k / m], default=0)
    assert got.get("fpr", set()) == {i for i, p in enumerate(pvals) if p is not None and p < alpha}
    assert got.get("fwe", set()) == {i for i, p in enumerate(pvals) if p is not None and p < alpha / m}
    assert got.get("fdr", set()) == {i for _, i in valid[:cut]}
    assert got["fwe"] <= got["fdr"] <= got["fpr"]
    summary = {r["mode"]: r["n_selected"] for r in selection.selection_summary(selection.select_positions(scores, m, alpha), m).collect()}
    assert set(summary) == {"fpr", "fdr", "fwe"}


def test_f_regression_from_sums_matches_direct_correlation(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    x = rng.normal(size=50)
    y = 2 * x + rng.normal(size=50)
    stats = spark.createDataFrame(
        [(0, float(x.sum()), float((x * x).sum()), float((x * y).sum())), (1, 0.0, 0.0, 0.0)],
        "position int, sx double, sxx double, sxy double",
    )
    rows = {r["position"]: r for r in selection.f_regression(stats, 50, float(y.sum()), float((y * y).sum())).collect()}
    r = float(np.corrcoef(x, y)[0, 1])
    assert math.isclose(rows[0]["r"], r, rel_tol=1e-9)
    assert math.isclose(rows[0]["f"], r * r / (1 - r * r) * 48, rel_tol=1e-9)
    assert rows[1]["r"] is None and rows[1]["p_value"] is None


def test_encoder_can_skip_normalisation(spark):
    df = spark.createDataFrame([(-2.0, 6.0, "x"), (1.0, 1.0, "y")], "a double, b double, k string")
    layout = encoding.fit_layout(encoding.category_index(df, ["k"]), ["a", "b"], ["k"])
    rows = encoding.encoder_model(layout, "v", normalize=False).transform(df).collect()
    assert sorted(r["v"].toArray().tolist() for r in rows) == [[-2.0, 6.0, 1.0], [1.0, 1.0, 0.0]]
