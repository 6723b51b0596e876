"""Splitting, cross-validated regression and held-out evaluation.

Linear models are fitted by :mod:`tarmac.operators.linear`, trees by
:mod:`tarmac.operators.trees`. Metrics are one aggregate over the scored rows.
Every seed is explicit so a run is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tarmac.operators.trees import fit_and_validate, vector_entries

FOLDS = 3


def with_split(df: DataFrame, seed: int = 10, train_share: float = 0.7) -> DataFrame:
    """Add ``draw``, ``split`` (``train`` or ``test``) and ``fold`` to every row, the same on any cluster.

    The side is drawn from a hash of the seed, the row's values and its number
    among equal rows, so neither partitioning nor order matters and equal rows
    are drawn one by one. Equal rows are counted before the shuffle.
    """
    each = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n")).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n").cast("int"))))
    text = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    drawn = each.withColumn("draw", F.xxhash64(F.lit(seed), text, "__copy")).drop("__n", "__copy")
    share = F.shiftrightunsigned("draw", 11) * F.lit(2.0**-53)
    return drawn.withColumn("split", F.when(share < train_share, "train").otherwise("test")).withColumn(
        "fold", F.pmod(F.xxhash64("draw"), F.lit(FOLDS)).cast("int")
    )


def without_empty_folds(train: DataFrame) -> DataFrame:
    """``train``, its ``fold`` dealt anew in turn if one has no row, which only happens to a few dozen rows at most."""
    if train.select("fold").distinct().count() == FOLDS:
        return train
    numbered = train.withColumn("fold", F.monotonically_increasing_id())
    return numbered.withColumn("fold", ((F.row_number().over(Window.orderBy("fold")) - 1) % FOLDS).cast("int"))


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: n, rmse = √mean((y − ŷ)²) and r2 = 1 − SSE/SST (null when SST = 0)."""
    y, yhat = F.col(label).cast("double"), F.col(prediction).cast("double")
    err2 = (y - yhat) * (y - yhat)
    n = F.count(F.lit(1))
    sst = F.var_pop(y) * n
    return scored.agg(
        n.cast("long").alias("n"),
        F.sqrt(F.try_divide(F.sum(err2), n)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err2), F.when(sst > 0, sst))).alias("r2"),
    )


def slice_features(df: DataFrame, indices: Sequence[int], input_col: str, output_col: str) -> DataFrame:
    """Add the given positions of a vector column, which must ascend, as sparse vectors.

    Takes time by the non-zero entries of a row, however many positions are kept.
    """
    kept = np.array(indices, np.int64)

    def sliced(batches):
        for batch in batches:
            vectors = batch.column(batch.schema.names.index(input_col))
            row, position, value = vector_entries(vectors)
            to = np.searchsorted(kept, position)
            found = np.nonzero(kept[np.minimum(to, len(kept) - 1)] == position)[0] if len(kept) else np.array([], np.int64)
            ends = pa.array(np.searchsorted(row[found], np.arange(len(vectors) + 1)).astype(np.int32))
            parts = {
                "type": pa.array(np.zeros(len(vectors), np.int8)),
                "size": pa.array(np.full(len(vectors), len(kept), np.int32)),
                "indices": pa.ListArray.from_arrays(ends, pa.array(to[found].astype(np.int32))),
                "values": pa.ListArray.from_arrays(ends, pa.array(value[found])),
            }
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(list(parts.values()), list(parts))], [*batch.schema.names, output_col])

    return df.mapInArrow(sliced, StructType([*df.schema.fields, StructField(output_col, VectorUDT())]))


def estimator_and_grid(algorithm: str, features: str, label: str, seed: int | None = 42, max_iter: int = 10):
    """The estimator of an algorithm code and its parameter grid.

    ``lr``: elastic net, regParam {0.1, 0.01} × elasticNetParam {1, 0.8, 0.5};
    ``glr``: Gaussian family, identity link, regParam {0.1, 0.01};
    ``dt`` and ``rf``: library defaults (depth 5, 32 bins, 20 trees), one point.
    ``seed=None`` leaves the tree seeds at the library default.
    """
    seeded = {} if seed is None else {"seed": seed}
    if algorithm == "lr":
        est = LinearRegression(featuresCol=features, labelCol=label, maxIter=max_iter)
        grid = (
            ParamGridBuilder()
            .addGrid(est.regParam, [0.1, 0.01])
            .addGrid(est.elasticNetParam, [1.0, 0.8, 0.5])
            .build()
        )
    elif algorithm == "glr":
        est = GeneralizedLinearRegression(
            featuresCol=features, labelCol=label, family="gaussian", link="identity", maxIter=max_iter
        )
        grid = ParamGridBuilder().addGrid(est.regParam, [0.1, 0.01]).build()
    elif algorithm == "dt":
        est = DecisionTreeRegressor(featuresCol=features, labelCol=label, **seeded)
        grid = ParamGridBuilder().build()
    elif algorithm == "rf":
        est = RandomForestRegressor(featuresCol=features, labelCol=label, **seeded)
        grid = ParamGridBuilder().build()
    else:
        raise ValueError(f"unknown algorithm {algorithm!r}")
    return est, grid


def cross_validate(train: DataFrame, estimator, grid: Sequence[dict], width: int) -> tuple[object, dict, list[float]]:
    """The trees fitted on all of ``train``, the only point of their ``grid``, and its mean RMSE.

    ``fold`` names each row's fold and ``draw`` holds its random bits. The
    models of all folds and the final one grow in the same passes over the rows.
    """
    (point,) = grid
    trees = estimator.getNumTrees() if isinstance(estimator, RandomForestRegressor) else 1
    model, errors = fit_and_validate(train, estimator.getLabelCol(), width, FOLDS, trees, estimator.getSeed())
    return model, point, [float(np.mean(errors))]
