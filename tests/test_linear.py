"""Linear models from sums of products, against those fitted on the rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tarmac.operators import linear, modeling


@pytest.fixture(scope="module")
def rows(spark):
    random = np.random.default_rng(5)
    made = []
    for i in range(600):
        # Position 6 is constant, 7 always absent.
        entries = {0: float(random.normal(3, 2)), int(random.integers(1, 6)): 0.5, 6: 1.0}
        label = float(4 * entries[0] + 10 * (2 in entries) + random.normal())
        made.append((Vectors.sparse(8, entries), label, i % 3))
    return spark.createDataFrame(made, ["features", "y", "fold"]).cache()


@pytest.mark.parametrize("algorithm", ["lr", "glr"])
def test_grid_equals_fits_on_the_rows(spark, rows, algorithm):
    estimator, grid = modeling.estimator_and_grid(algorithm, "features", "y")
    model, best, errors = linear.cross_validate(spark, linear.products(rows, "y", 8, 3), estimator, grid)
    evaluator = RegressionEvaluator(labelCol="y")
    for point, error in zip(grid, errors):
        want = [evaluator.evaluate(estimator.fit(rows.where(F.col("fold") != f), point).transform(rows.where(F.col("fold") == f))) for f in range(3)]
        assert error == pytest.approx(np.mean(want), rel=1e-7)
    assert best == grid[int(np.argmin(errors))]
    direct = estimator.fit(rows, best)
    assert model.coefficients.toArray() == pytest.approx(direct.coefficients.toArray(), abs=1e-6)
    assert model.intercept == pytest.approx(direct.intercept, abs=1e-6)


def test_sums_of_some_features_equal_their_own(rows):
    every = linear.products(rows, "y", 8, 3)[1].of([0, 2])
    sliced = modeling.slice_features(rows, [0, 2], "features", "few").select(F.col("few").alias("features"), "y", "fold")
    alone = linear.products(sliced, "y", 2, 3)[1]
    for column in range(4):
        assert every.with_column(column) == pytest.approx(alone.with_column(column))


def test_a_grid_takes_one_pass_over_the_rows(spark, rows):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    estimator, grid = modeling.estimator_and_grid("lr", "features", "y")
    linear.cross_validate(spark, linear.products(rows.mapInArrow(counted, rows.schema), "y", 8, 3), estimator, grid)
    assert read.value == 600


def test_a_constant_label_is_predicted_as_it_is(spark, rows):
    sums = linear.products(rows.withColumn("y", F.lit(7)), "y", 8, 3)[0]
    weights, intercept = linear.fit(spark, sums, LinearRegression(regParam=0.1, elasticNetParam=0.5), {})
    assert not weights.any() and intercept == 7


def test_only_features_that_occur_together_send_a_sum(spark):
    made = [(Vectors.sparse(3000, {i: 1.0, i + 1: 2.0}), float(i + 1), 0) for i in range(100)]
    sums = linear.products(spark.createDataFrame(made, ["features", "y", "fold"]), "y", 3000)[0]
    # 101 features with themselves, the constant and the label, 100 pairs, and the two last columns.
    assert len(sums.total) == 3 * 101 + 100 + 3
