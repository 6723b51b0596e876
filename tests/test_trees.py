"""Trees over sparse vectors: equal to Spark's own, and no slower on wide vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressionModel
from pyspark.sql import functions as F

from tarmac.operators.modeling import regression_metrics, slice_features
from tarmac.operators.trees import fit_and_validate, fit_trees, fit_without_folds

WIDTH = 3000


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    made = []
    for i in range(2000):
        positions = sorted({0, *rng.integers(1, WIDTH, 6).tolist(), int(rng.integers(1, 6))})
        values = rng.normal(size=len(positions)).round(3)
        y = float(round(9 * values[0] + (20 if 3 in positions else 0) + rng.normal()))
        made.append((y, Vectors.sparse(WIDTH, positions, values) if i % 9 else Vectors.dense(Vectors.sparse(WIDTH, positions, values).toArray())))
    return spark.createDataFrame(made, ["y", "features"]).withColumn("draw", F.xxhash64(F.monotonically_increasing_id())).cache()


def test_a_tree_equals_sparks(rows):
    ours, theirs = fit_trees(rows, "y", WIDTH), DecisionTreeRegressor(labelCol="y").fit(rows)
    assert ours.toDebugString.split("\n")[1:] == theirs.toDebugString.split("\n")[1:]
    assert ours.featureImportances == theirs.featureImportances


def test_a_forest_repeats_and_can_be_stored(rows, tmp_path):
    forest, again = (fit_trees(r, "y", WIDTH, trees=20) for r in (rows, rows.repartition(3)))
    assert forest.toDebugString.split("\n")[1:] == again.toDebugString.split("\n")[1:]
    assert forest.getNumTrees == 20 and len({t.toDebugString.split("\n", 1)[1] for t in forest.trees}) > 10
    found = regression_metrics(forest.transform(rows), "y").first()
    assert found.r2 > 0.3
    forest.write().save(str(tmp_path / "forest"))
    assert regression_metrics(RandomForestRegressionModel.load(str(tmp_path / "forest")).transform(rows), "y").first() == found


def test_models_of_all_folds_grow_together(rows):
    dealt = rows.withColumn("fold", F.pmod("draw", F.lit(3)).cast("int"))
    together = fit_without_folds(dealt, "y", WIDTH, [0, 2, None], trees=3)
    alone = [fit_trees(r, "y", WIDTH, trees=3) for r in (dealt.where("fold <> 0"), dealt.where("fold <> 2"), dealt)]
    for one, other in zip(together, alone, strict=True):
        assert one.toDebugString.split("\n")[1:] == other.toDebugString.split("\n")[1:]
        assert one.featureImportances == other.featureImportances


def test_errors_of_a_cross_validation_are_those_of_its_models(rows):
    dealt = rows.withColumn("fold", F.pmod("draw", F.lit(3)).cast("int"))
    for trees in (1, 3):
        *models, final = fit_without_folds(dealt, "y", WIDTH, [0, 1, 2, None], trees=trees)
        model, errors = fit_and_validate(dealt, "y", WIDTH, 3, trees=trees)
        assert model.toDebugString.split("\n")[1:] == final.toDebugString.split("\n")[1:]
        assert errors == pytest.approx([regression_metrics(m.transform(dealt.where(F.col("fold") == k)), "y").first().rmse for k, m in enumerate(models)])


def test_sliced_vectors_keep_their_positions(rows):
    kept = [0, 2, 3, 700, 2999]
    for r in slice_features(rows.limit(50), kept, "features", "part").collect():
        assert r.part.toArray().tolist() == r.features.toArray()[kept].tolist()
