"""Linear regression from sums of products.

A least-squares fit sees its rows only through the sums of the products of
their values. One pass adds these sums up for every fold. All points of a
parameter grid, and their errors on the folds left out, follow from the sums,
so neither takes another pass over the rows. The driver sees one number per
fold and pair of features that occur together.

Penalties and standardisation are those of ``pyspark.ml``'s linear models, and
so is the solver for penalties on absolute weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.common import _java2py, _py2java
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.trees import vector_entries

#: Sums sent on together.
SENT = 1 << 20


@dataclass
class Products:
    """Sums over rows of ``row[first] * row[second]``, where ``first <= second``; sums of zero may be absent.

    The columns are the features, then a constant 1, then the label.
    """

    width: int
    first: np.ndarray
    second: np.ndarray
    total: np.ndarray

    def __add__(self, other: Products) -> Products:
        return Products(self.width, *(np.concatenate(p) for p in ((self.first, other.first), (self.second, other.second), (self.total, other.total))))

    def of(self, features: Sequence[int]) -> Products:
        """The sums of some features, which must ascend, alone."""
        to = np.full(self.width + 2, -1, np.int32)
        to[[*features, self.width, self.width + 1]] = np.arange(len(features) + 2)
        kept = (to[self.first] >= 0) & (to[self.second] >= 0)
        return Products(len(features), to[self.first[kept]], to[self.second[kept]], self.total[kept])

    def with_column(self, column: int) -> np.ndarray:
        """Sums of the products of every column with this one."""
        sums = np.zeros(self.width + 2)
        for one, other in ((self.first, self.second), (self.second, self.first)):
            here = one == column
            sums += np.bincount(other[here], self.total[here], self.width + 2)
        sums[column] /= 2
        return sums

    def rmse(self, weights: np.ndarray, intercept: float) -> float:
        """Root of the mean squared error of a linear model on the rows."""
        error = np.array([*-weights, -intercept, 1.0])
        twice = np.where(self.first == self.second, 1.0, 2.0)
        return float(np.sqrt(max(np.sum(twice * self.total * error[self.first] * error[self.second]), 0.0) / self.with_column(self.width)[self.width]))


def products(rows: DataFrame, label: str, width: int, folds: int = 1) -> dict[int, Products]:
    """The sums of each fold that has rows; ``fold`` numbers them from 0, ``features`` has ``width`` positions."""
    size = (width + 2) * (width + 3) // 2

    def add(batches):
        # Pairs of columns are numbered by the greater column, then by the other one.
        totals = np.zeros(folds * size)
        for batch in batches:
            row, feature, value = vector_entries(batch["features"])
            place = np.arange(len(row)) - np.searchsorted(row, row)
            column = np.zeros((place.max(initial=-1) + 3, batch.num_rows), np.int64)
            held = np.zeros(column.shape)
            column[place, row], held[place, row] = feature, value
            column[-2], held[-2] = width, 1.0
            column[-1], held[-1] = width + 1, batch[label].to_numpy()
            start = column * (column + 1) // 2 + batch["fold"].to_numpy() * size
            for j in range(len(column)):
                for i in range(j + 1):
                    np.add.at(totals, start[j] + column[i], held[i] * held[j])
        filled = np.flatnonzero(totals)
        for at in range(0, len(filled), SENT):
            some = filled[at : at + SENT]
            yield pa.RecordBatch.from_pydict({"pair": some, "total": totals[some]})

    parts = rows.select("features", F.col(label).cast("double").alias(label), "fold").mapInArrow(add, "pair long, total double")
    found = parts.groupBy("pair").agg(F.sum("total").alias("total")).toArrow()
    pair, total = found["pair"].to_numpy(), found["total"].to_numpy()
    starts = np.arange(width + 2) * np.arange(1, width + 3) // 2
    out = {}
    for fold in np.unique(pair // size).tolist():
        here = pair // size == fold
        second = np.searchsorted(starts, pair[here] % size, "right") - 1
        out[fold] = Products(width, (pair[here] % size - starts[second]).astype(np.int32), second.astype(np.int32), total[here])
    return out


def solve(spark: SparkSession, sums: Products, penalty: float, absolute: float, max_iter: int, tolerance: float) -> tuple[np.ndarray, float]:
    """Weights and intercept of least squares under a ``penalty``, of which the share ``absolute`` is on absolute weights."""
    width = sums.width
    ones, labels = sums.with_column(width), sums.with_column(width + 1)
    n = ones[width]
    squares = np.zeros(width + 2)
    same = sums.first == sums.second
    np.add.at(squares, sums.first[same], sums.total[same])
    mean = ones / n
    spread = np.sqrt(np.maximum(squares / n - mean * mean, 0.0))
    label_mean, label_spread = mean[-1], spread[-1]
    if label_spread == 0:
        return np.zeros(width), float(label_mean)
    # Constant features get no weight.
    scale = np.divide(1.0, spread[:width], out=np.zeros(width), where=spread[:width] > 0)
    penalty /= label_spread
    inner = sums.second < width
    i, j = sums.first[inner].astype(np.int64), sums.second[inner].astype(np.int64)
    scaled = sums.total[inner] / n * scale[i] * scale[j]
    centre, towards = mean[:width] * scale, labels[:width] / n * scale / label_spread
    if absolute == 0:
        matrix = np.zeros((width, width))
        np.add.at(matrix, (i, j), scaled)
        matrix += np.triu(matrix, 1).T
        matrix -= np.outer(centre, centre)
        matrix[np.diag_indices(width)] += penalty
        weights = np.linalg.solve(matrix, towards - centre * label_mean / label_spread)
    else:
        # Columns of the upper half one after another; the constant is the last column.
        upper = np.zeros((width + 1) * (width + 2) // 2)
        np.add.at(upper, j * (j + 1) // 2 + i, scaled)
        each = np.arange(width)
        upper[each * (each + 3) // 2] += penalty * (1 - absolute)
        upper[-width - 1 :] = [*centre, 1.0]
        weights = _quasi_newton(spark, upper, np.append(towards, label_mean / label_spread), centre, squares[-1] / n / label_spread**2, penalty * absolute, max_iter, tolerance)
    weights = weights * scale * label_spread
    return weights, float(label_mean - weights @ mean[:width])


def _quasi_newton(spark, upper, towards, centre, label_square, penalty, max_iter, tolerance) -> np.ndarray:
    sc = spark.sparkContext
    vector = lambda values: _py2java(sc, DenseVector(values))
    each = getattr(sc._jvm.scala.collection.immutable, "ArraySeq$ofDouble")(vector(np.append(np.full(len(centre), penalty), 0.0)).values())
    solver = sc._jvm.org.apache.spark.ml.optim.QuasiNewtonSolver(True, max_iter, tolerance, sc._jvm.scala.Some(each))
    found = solver.solve(float(towards[-1]), float(label_square), vector(towards), vector(upper), vector(centre))
    return _java2py(sc, sc._jvm.org.apache.spark.ml.linalg.DenseVector(found.coefficients())).toArray()[: len(centre)]


def fit(spark: SparkSession, sums: Products, estimator: LinearRegression | GeneralizedLinearRegression, point: dict):
    """Weights and intercept that ``estimator``, with the parameters ``point``, finds on the rows behind ``sums``."""
    chosen = estimator.copy(point)
    absolute = chosen.getElasticNetParam() if isinstance(chosen, LinearRegression) else 0.0
    return solve(spark, sums, chosen.getRegParam(), absolute, chosen.getMaxIter(), chosen.getTol())


def model(spark: SparkSession, estimator: LinearRegression | GeneralizedLinearRegression, weights: np.ndarray, intercept: float):
    """The ``pyspark.ml`` model of ``estimator`` with these weights."""
    kind = GeneralizedLinearRegressionModel if isinstance(estimator, GeneralizedLinearRegression) else LinearRegressionModel
    java = getattr(spark.sparkContext._jvm.org.apache.spark.ml.regression, kind.__name__)
    built = kind(java(estimator.uid, _py2java(spark.sparkContext, Vectors.dense(weights)), intercept))
    return built.setFeaturesCol(estimator.getFeaturesCol()).setPredictionCol(estimator.getPredictionCol())


def cross_validate(spark: SparkSession, folds: dict[int, Products], estimator, grid: Sequence[dict]) -> tuple[object, dict, list[float]]:
    """The model fitted on all folds with the best point of ``grid``, that point, and each point's mean RMSE."""
    errors = np.zeros((len(grid), len(folds)))
    for k, (fold, left_out) in enumerate(folds.items()):
        others = [sums for other, sums in folds.items() if other != fold] or [left_out]
        rest = sum(others[1:], others[0])
        for i, point in enumerate(grid):
            errors[i, k] = left_out.rmse(*fit(spark, rest, estimator, point))
    means = errors.mean(axis=1).tolist()
    best = grid[int(np.argmin(means))]
    every = list(folds.values())
    return model(spark, estimator, *fit(spark, sum(every[1:], every[0]), estimator, best)), best, means
