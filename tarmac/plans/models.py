"""The ten cross-validated arrival-delay runs and their reports.

Runs: linear regression on the fpr, fdr and fwe selections; Gaussian GLM on
fwe; decision tree and random forest on each selection. All runs share one
encoded table with one random 70/30 split (seed 10), and the encoder and
selections fitted once.

With a store folder each finished run is written there (its grid scores,
chosen parameters, tree sizes, held-out predictions and metrics); a restarted
job reads finished runs back instead of refitting them.
"""

from __future__ import annotations

import json
import os
import random
import threading
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import linear, modeling
from tarmac.plans.features import FeatureSpace
from tarmac.plans.flight_schema import LABEL
from tarmac.workspace import completed_attempt, materialize, stage, stage_exists, write_attempt

SPLIT_SEED = 10
TREE_SEED = 42
MAX_ITER = 10
GLR_MAX_FEATURES = 4096
# Runs in flight.
RUN_CONCURRENCY = 3

# Runs of the leaderboard, in report order, and their report labels.
RUNS = [
    ("lr", "fpr"),
    ("lr", "fdr"),
    ("lr", "fwe"),
    ("glr", "fwe"),
    ("dt", "fpr"),
    ("dt", "fdr"),
    ("dt", "fwe"),
    ("rf", "fpr"),
    ("rf", "fdr"),
    ("rf", "fwe"),
]
ALGORITHM_NAMES = {
    "lr": "LINEAR REGRESSION",
    "glr": "GENERALIZED LINEAR REGRESSION",
    "dt": "DECISION TREE REGRESSION",
    "rf": "RANDOM FOREST REGRESSION",
}
SELECTION_NAMES = {
    "fpr": "False Positive Rate",
    "fdr": "False Discovery Rate",
    "fwe": "Family-Wise Error Rate",
}

SUMMARY_SCHEMA = (
    "algorithm string, selection string, n_features int, grid string, params string, "
    "reg_param double, elastic_net_param double, rmse double, r2 double, "
    "leaves int, depth int, trees int, max_depth int"
)


def algorithm_label(algorithm: str, selection: str) -> str:
    return f"{ALGORITHM_NAMES[algorithm]} - {SELECTION_NAMES[selection]} Selection"


def split_table(table: DataFrame, path: str | None = None, seed: int = SPLIT_SEED) -> DataFrame:
    """``table`` plus its split side and fold; written to ``path`` when given."""
    drawn = modeling.with_split(table, seed)
    return drawn if path is None else materialize(drawn, path)


def _plain(v) -> str:
    if isinstance(v, bool):
        return str(v).lower()
    if isinstance(v, float):
        return repr(v)
    return str(v)


class GlrTooWide(ValueError):
    """The selection is wider than the Gaussian GLM solver accepts."""


@dataclass
class ModelRuns:
    """Run, store and report the ten regressions over one encoded, split table.

    ``encoded`` holds the label, the normalised vector ``normFeatures`` and
    ``split``. ``store`` is a folder for finished runs (or None).

    ``per_selection_split=True`` instead draws a separate ``randomSplit``
    (seed 10) of each selection's table, and ``seeded=False`` takes new
    cross-validation and tree seeds each time; together they
    reproduce the original job's behaviour.
    """

    spark: SparkSession
    encoded: DataFrame
    space: FeatureSpace
    store: str | None = None
    label: str = LABEL
    per_selection_split: bool = False
    seeded: bool = True

    def _run_dir(self, algorithm: str, selection: str) -> str | None:
        return None if self.store is None else os.path.join(self.store, f"{algorithm}_{selection}")

    def data(self, selection: str, stored: bool = True) -> tuple[DataFrame, DataFrame]:
        """Training and test rows of a selection; ``stored`` keeps the sliced vectors for all runs that read them often.

        A split of its own is always drawn from stored rows.
        """
        sliced = modeling.slice_features(self.encoded, self.space.selections[selection], "normFeatures", "features")
        sliced = sliced.drop("normFeatures")
        if self.store is not None and (stored or self.per_selection_split):
            with self._locks[selection]:
                sliced = stage(self.spark, os.path.join(self.store, f"selected_{selection}"), lambda rows=sliced: rows)
        if self.per_selection_split:
            train, test = sliced.randomSplit([0.7, 0.3], SPLIT_SEED)
            draw = F.xxhash64(F.lit(SPLIT_SEED if self.seeded else random.getrandbits(31)), F.monotonically_increasing_id())
            return train.withColumn("draw", draw).withColumn("fold", F.pmod(F.xxhash64("draw"), F.lit(modeling.FOLDS)).cast("int")), test
        train = sliced.where(F.col("split") == "train").drop("split")
        test = sliced.where(F.col("split") == "test").drop("split")
        return train, test

    def _fit(self, algorithm: str, selection: str):
        n_features = len(self.space.selections[selection])
        summary = {
            "algorithm": algorithm,
            "selection": selection,
            "n_features": n_features,
            "grid": "[]",
            "params": "{}",
            "reg_param": None,
            "elastic_net_param": None,
            "rmse": None,
            "r2": None,
            "leaves": None,
            "depth": None,
            "trees": None,
            "max_depth": None,
        }
        est, grid = modeling.estimator_and_grid(
            algorithm, "features", self.label, TREE_SEED if self.seeded else random.getrandbits(31), MAX_ITER
        )
        if n_features == 0 or algorithm == "glr" and n_features > GLR_MAX_FEATURES:
            summary["grid"] = json.dumps(self._grid_rows(grid, [None] * len(grid)))
            return summary, None
        if algorithm in ("lr", "glr"):
            train, test = self.data(selection, stored=False)
            # The sums and the solver are held by the driver, for one run at a time.
            with self._solving:
                best, point, errors = linear.cross_validate(self.spark, self._products(selection, train), est, grid)
        else:
            train, test = self.data(selection)
            best, point, errors = modeling.cross_validate(modeling.without_empty_folds(train), est, grid, n_features)
        chosen = est.copy(point)
        summary.update(grid=json.dumps(self._grid_rows(grid, errors)), params=json.dumps(self._params(algorithm, chosen)))
        if algorithm in ("lr", "glr"):
            summary["reg_param"] = float(chosen.getOrDefault("regParam"))
        if algorithm == "lr":
            summary["elastic_net_param"] = float(chosen.getOrDefault("elasticNetParam"))
        if algorithm == "dt":
            summary["depth"] = int(best.depth)
            summary["leaves"] = int((best.numNodes + 1) // 2)
        if algorithm == "rf":
            summary["trees"] = int(best.getNumTrees)
            summary["max_depth"] = int(max(t.depth for t in best.trees))
        predictions = best.transform(test).select(
            F.lit(algorithm).alias("algorithm"),
            F.lit(selection).alias("selection"),
            F.col(self.label).cast("int").alias(self.label),
            F.col("prediction").cast("double").alias("prediction"),
            *(c for c in test.columns if c == "draw"),
        )
        return summary, predictions

    def _products(self, selection: str, train: DataFrame) -> dict[int, linear.Products]:
        """Sums of products of each fold of ``train``.

        Runs that share one split take them from those of a wider selection.
        """
        wanted = self.space.selections[selection]
        if self._sums is None or self.per_selection_split or not set(wanted) <= set(self._sums[0]):
            self._sums = None
            folds = linear.products(train, self.label, len(wanted), modeling.FOLDS)
            if len(folds) < modeling.FOLDS:
                folds = linear.products(modeling.without_empty_folds(train), self.label, len(wanted), modeling.FOLDS)
            self._sums = wanted, folds
        held, folds = self._sums
        return folds if held == wanted else {fold: sums.of(np.searchsorted(held, wanted)) for fold, sums in folds.items()}

    @staticmethod
    def _grid_rows(grid, scores) -> list[dict]:
        """One record per grid point; a run that cannot be fitted has no score."""
        named = [{p.name: v for p, v in point.items()} for point in grid]
        return [
            {"reg_param": n.get("regParam"), "elastic_net_param": n.get("elasticNetParam"), "avg_rmse": s}
            for n, s in zip(named, scores)
        ]

    @staticmethod
    def _params(algorithm: str, model) -> dict:
        if algorithm == "lr":
            keys = ["regParam", "elasticNetParam", "maxIter"]
        elif algorithm == "glr":
            keys = ["regParam", "maxIter", "family", "link"]
        elif algorithm == "dt":
            keys = ["maxDepth", "maxBins"]
        else:
            keys = ["maxDepth", "maxBins", "numTrees"]
        return {k: _plain(model.getOrDefault(k)) for k in keys}

    def run(self, algorithm: str, selection: str) -> None:
        """Fit one run unless the store already holds it."""
        run_dir = self._run_dir(algorithm, selection)
        if run_dir is not None and stage_exists(self.spark, os.path.join(run_dir, "summary")):
            return
        summary, predictions = self._fit(algorithm, selection)
        if predictions is not None:
            scored = predictions
            if run_dir is not None:
                scored = self.spark.read.parquet(write_attempt(predictions, os.path.join(run_dir, "predictions")))
            else:
                scored = predictions.cache()
            m = modeling.regression_metrics(scored, self.label).collect()[0]
            summary["rmse"], summary["r2"] = m["rmse"], m["r2"]
            self._memory_predictions[(algorithm, selection)] = scored
        row = self.spark.createDataFrame([summary], SUMMARY_SCHEMA)
        if run_dir is not None:
            write_attempt(row, os.path.join(run_dir, "summary"))
        else:
            self._memory_summaries[(algorithm, selection)] = row.cache()

    def __post_init__(self):
        self._memory_summaries: dict = {}
        self._memory_predictions: dict = {}
        self._done: set = set()
        self._locks = {selection: threading.Lock() for selection in SELECTION_NAMES}
        self._solving = threading.Lock()
        self._sums: tuple | None = None

    def ensure(self, runs=RUNS, concurrency: int = RUN_CONCURRENCY) -> None:
        """Finish every run in ``runs``; independent runs are submitted from a few threads.

        Each run is a chain of small iterative jobs, so running a few at once
        keeps the cluster busy between them.
        """
        from concurrent.futures import ThreadPoolExecutor

        todo = [r for r in runs if r not in self._done]
        if concurrency <= 1 or len(todo) <= 1:
            for algorithm, selection in todo:
                self.run(algorithm, selection)
        else:
            with ThreadPoolExecutor(max_workers=concurrency) as pool:
                for future in [pool.submit(self.run, a, s) for a, s in todo]:
                    future.result()
        self._sums = None
        self._done.update(todo)

    def summaries(self, runs=RUNS) -> DataFrame:
        self.ensure(runs)
        frames = []
        for algorithm, selection in runs:
            run_dir = self._run_dir(algorithm, selection)
            if run_dir is not None:
                frames.append(self.spark.read.parquet(completed_attempt(self.spark, os.path.join(run_dir, "summary"))))
            else:
                frames.append(self._memory_summaries[(algorithm, selection)])
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def predictions(self, runs=RUNS) -> DataFrame:
        """Label and prediction of every test row under each run, with the row's ``draw`` where the runs share one split."""
        self.ensure(runs)
        frames = []
        for algorithm, selection in runs:
            run_dir = self._run_dir(algorithm, selection)
            done = None if run_dir is None else completed_attempt(self.spark, os.path.join(run_dir, "predictions"))
            if done is not None:
                frames.append(self.spark.read.parquet(done))
            elif (algorithm, selection) in self._memory_predictions:
                frames.append(self._memory_predictions[(algorithm, selection)])
        if not frames:
            return self.spark.createDataFrame([], f"algorithm string, selection string, {self.label} int, prediction double, draw long")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    # ------------------------------------------------------------ reports

    def leaderboard(self) -> DataFrame:
        """Ten rows: Algorithm label, held-out RMSE and R²."""
        s = self.summaries()
        label = F.concat(
            F.create_map(*[x for k, v in ALGORITHM_NAMES.items() for x in (F.lit(k), F.lit(v))])[F.col("algorithm")],
            F.lit(" - "),
            F.create_map(*[x for k, v in SELECTION_NAMES.items() for x in (F.lit(k), F.lit(v))])[F.col("selection")],
            F.lit(" Selection"),
        )
        return s.select(label.alias("Algorithm"), F.col("rmse").alias("RMSE"), F.col("r2").alias("R2"))

    def grid_scores(self) -> DataFrame:
        """Mean cross-validated RMSE of every grid point of every run."""
        s = self.summaries()
        point = "struct<reg_param:double,elastic_net_param:double,avg_rmse:double>"
        return s.select(
            "algorithm", "selection", F.explode(F.from_json("grid", f"array<{point}>")).alias("g")
        ).select("algorithm", "selection", "g.reg_param", "g.elastic_net_param", "g.avg_rmse")

    def best_params(self) -> DataFrame:
        """Parameters of each run's winning model, values as text."""
        s = self.summaries()
        return s.select(
            "algorithm", "selection", F.explode(F.from_json("params", "map<string,string>")).alias("param", "value")
        )

    def linear_regression_cv(self) -> DataFrame:
        s = self.summaries([r for r in RUNS if r[0] == "lr"])
        return s.select("selection", "reg_param", "elastic_net_param", "rmse", "r2")

    def glm_regression_fwe(self) -> DataFrame:
        width = len(self.space.selections["fwe"])
        if width > GLR_MAX_FEATURES:
            raise GlrTooWide(f"the fwe selection keeps {width} features; the Gaussian GLM accepts at most {GLR_MAX_FEATURES}")
        s = self.summaries([("glr", "fwe")])
        return s.select("selection", "reg_param", "rmse", "r2")

    def decision_tree_regression(self) -> DataFrame:
        s = self.summaries([r for r in RUNS if r[0] == "dt"])
        return s.select("selection", "rmse", "r2", "leaves", "depth")

    def random_forest_regression(self) -> DataFrame:
        s = self.summaries([r for r in RUNS if r[0] == "rf"])
        return s.select("selection", "rmse", "r2", "trees", "max_depth")

    def heldout_predictions(self) -> DataFrame:
        return self.predictions().drop("draw")
