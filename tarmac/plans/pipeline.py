"""End-to-end flight-delay job: typed records to the ten-run leaderboard.

Stages and what each writes under the job's work folder:

* ``modelling``: the cleaned, derived and imputed modelling table;
* ``reports/*``: describe, correlations and outlier counts of the data the
  models see, written before any model is trained;
* ``index``, ``scores``: the category numbering and per-position F-test
  scores, i.e. the fitted encoder and selectors;
* ``encoded``: label, normalised sparse feature vector and the one random
  70/30 split shared by every run;
* ``runs/<algorithm>_<selection>``: each finished run.

Every stage first looks for its finished output (a ``_SUCCESS`` marker), so a
restarted job resumes where it stopped and never refits finished runs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import encoding, imputation, selection
from tarmac.plans import features as fs
from tarmac.plans import modelling_table as mt
from tarmac.plans.flight_schema import CATEGORICAL_COLUMNS, LABEL, NUMERIC_COLUMNS, NUMERIC_FEATURES
from tarmac.plans.ingest import read_flight_csv_files
from tarmac.plans.models import ModelRuns, split_table
from tarmac.workspace import completed_attempt, stage, stage_exists


def _cached_table(spark: SparkSession, path: str, build) -> DataFrame:
    return stage(spark, path, build)


def clean_table(flights: DataFrame, work_dir: str) -> DataFrame:
    """The deduplicated 17-column rows under ``work_dir/clean``, built once.

    Every later stage (profiles, derivation, imputation) reads this table, so
    the job shuffles for duplicate removal exactly once.
    """
    return stage(flights.sparkSession, os.path.join(work_dir, "clean"), lambda: mt.clean_flights(flights))


def modelling_table(flights: DataFrame, work_dir: str) -> DataFrame:
    """The modelling table under ``work_dir/modelling``, built once."""
    spark = flights.sparkSession
    done = completed_attempt(spark, os.path.join(work_dir, "modelling"))
    if done is not None:
        return spark.read.parquet(done)
    return mt.prepare(flights, work_dir, clean=clean_table(flights, work_dir))[0]


def history_fills(flights: DataFrame, work_dir: str) -> dict:
    """Fill values learned from the flight history (the pre-imputation rows under ``work_dir``)."""
    spark = flights.sparkSession
    modelling_table(flights, work_dir)
    prefill = spark.read.parquet(completed_attempt(spark, os.path.join(work_dir, "prefill")))
    return imputation.collect_fills(mt.fill_values(prefill), NUMERIC_COLUMNS)


_SPACES: dict = {}


def feature_space(table: DataFrame, work_dir: str, alpha: float = fs.ALPHA) -> fs.FeatureSpace:
    """Category numbering and F-test scores fitted on ``table``, stored and reused.

    Within one session the fitted space of a work folder is also kept in
    memory, so later reports skip rebuilding the encoder.
    """
    spark = table.sparkSession
    key = (spark.sparkContext.applicationId, work_dir, alpha)
    if key not in _SPACES:
        _SPACES[key] = _fit_feature_space(table, work_dir, alpha)
    return _SPACES[key]


def _fit_feature_space(table: DataFrame, work_dir: str, alpha: float) -> fs.FeatureSpace:
    spark = table.sparkSession
    index = _cached_table(spark, os.path.join(work_dir, "index"), lambda: fs.category_index(table))
    layout = encoding.fit_layout(index, NUMERIC_FEATURES, CATEGORICAL_COLUMNS)
    layout_df = encoding.feature_layout(index, NUMERIC_FEATURES, CATEGORICAL_COLUMNS).cache()
    scores = _cached_table(
        spark, os.path.join(work_dir, "scores"), lambda: fs.f_regression_scores(table, layout, layout_df)
    )
    selected = selection.select_positions(scores, layout.width, alpha).cache()
    chosen: dict[str, list[int]] = {m: [] for m in selection.MODES}
    for r in selected.collect():
        chosen[r["mode"]].append(int(r["position"]))
    chosen = {m: sorted(v) for m, v in chosen.items()}
    return fs.FeatureSpace(layout, layout_df, scores, selected, chosen)


def encoded_split(table: DataFrame, space: fs.FeatureSpace, work_dir: str) -> DataFrame:
    """Label, normalised vector, split side, fold and draw of every row, stored once."""
    keep = [LABEL, "split", "fold", "draw"]
    return stage(
        table.sparkSession,
        os.path.join(work_dir, "encoded"),
        lambda: encoding.encode(split_table(table), space.encoder, keep),
    )


@dataclass
class ModelInputs:
    modelling: DataFrame
    space: fs.FeatureSpace
    encoded: DataFrame
    runs: ModelRuns


def model_inputs(flights: DataFrame, work_dir: str) -> ModelInputs:
    """Everything the ten runs need, fitted once and stored under ``work_dir``."""
    table = modelling_table(flights, work_dir)
    if not stage_exists(flights.sparkSession, os.path.join(work_dir, "encoded")):
        mt.assert_quality(table)
    space = feature_space(table, work_dir)
    encoded = encoded_split(table, space, work_dir)
    runs = ModelRuns(flights.sparkSession, encoded, space, os.path.join(work_dir, "runs"))
    return ModelInputs(table, space, encoded, runs)


def pre_model_reports(flights: DataFrame, table: DataFrame, work_dir: str) -> dict[str, DataFrame]:
    """Describe, correlations and outlier counts, written before training."""
    spark = flights.sparkSession
    clean = clean_table(flights, work_dir)
    builders = {
        "describe": lambda: mt.describe_clean(clean),
        "corr_with_label": lambda: mt.corr_with_label_clean(clean),
        "corr_pairs": lambda: mt.corr_pairs_clean(clean),
        "outlier_counts": lambda: mt.outlier_counts(table),
    }
    return {
        name: _cached_table(spark, os.path.join(work_dir, "reports", name), build) for name, build in builders.items()
    }


def flight_delay_leaderboard(flights: DataFrame, work_dir: str) -> DataFrame:
    """The whole job from typed flight records; returns the stored ten-row leaderboard."""
    spark = flights.sparkSession
    out = os.path.join(work_dir, "leaderboard")
    if stage_exists(spark, out):
        return stage(spark, out, None)
    table = modelling_table(flights, work_dir)
    pre_model_reports(flights, table, work_dir)
    inputs = model_inputs(flights, work_dir)
    return stage(spark, out, lambda: inputs.runs.leaderboard().coalesce(1))


def leaderboard_from_files(spark: SparkSession, paths: Sequence[str], work_dir: str) -> DataFrame:
    """The whole job from delivered CSV files, plain or BZ2 and in any number, to the ten-row leaderboard.

    The typed records are stored first, so a restarted job parses nothing twice.
    """
    typed = stage(spark, os.path.join(work_dir, "typed"), lambda: read_flight_csv_files(spark, list(paths)))
    return flight_delay_leaderboard(typed.drop("file_name", "line_no"), work_dir)


def split_counts(encoded: DataFrame) -> DataFrame:
    """Rows per side of the split."""
    return encoded.groupBy("split").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def train_only_inputs(flights: DataFrame, work_dir: str) -> ModelInputs:
    """Model inputs with every fitted step learned from training rows only.

    The cleaned, derived rows are split first (seed 10, 70/30, drawn once and
    stored). Fill values, category numbering, layout, F-test scores and
    selections come from the training side; the test side gets the training
    fill values (its rows with a null label are not scored) and categories
    unseen in training set no indicator.
    """
    spark = flights.sparkSession
    drawn = _cached_table(spark, os.path.join(work_dir, "split"), lambda: split_table(mt.prefill_table(flights)))
    train_raw = drawn.where(F.col("split") == "train").drop("split", "fold", "draw")
    fills = imputation.collect_fills(mt.fill_values(train_raw), NUMERIC_COLUMNS)
    filled = imputation.apply_fills(drawn.where((F.col("split") == "train") | F.col(LABEL).isNotNull()), fills)
    table = _cached_table(spark, os.path.join(work_dir, "filled"), lambda: filled)
    train = table.where(F.col("split") == "train").drop("split", "fold", "draw")
    if not stage_exists(spark, os.path.join(work_dir, "encoded")):
        mt.assert_quality(train)
    space = feature_space(train, work_dir)
    encoded = stage(
        spark, os.path.join(work_dir, "encoded"), lambda: encoding.encode(table, space.encoder, [LABEL, "split", "fold", "draw"])
    )
    runs = ModelRuns(spark, encoded, space, os.path.join(work_dir, "runs"))
    return ModelInputs(train, space, encoded, runs)


def train_only_leaderboard(flights: DataFrame, work_dir: str) -> DataFrame:
    """The ten-run leaderboard without test rows leaking into any fitted step."""
    spark = flights.sparkSession
    out = os.path.join(work_dir, "leaderboard")
    if stage_exists(spark, out):
        return stage(spark, out, None)
    inputs = train_only_inputs(flights, work_dir)
    return stage(spark, out, lambda: inputs.runs.leaderboard().coalesce(1))


def original_job_leaderboard(flights: DataFrame, work_dir: str) -> DataFrame:
    """The original job's ten runs over its own modelling table, with its split and seeding."""
    from tarmac.plans import parity

    spark = flights.sparkSession
    out = os.path.join(work_dir, "leaderboard")
    if stage_exists(spark, out):
        return stage(spark, out, None)
    done = completed_attempt(spark, os.path.join(work_dir, "modelling"))
    table = spark.read.parquet(done) if done is not None else parity.prepare_original(flights, work_dir)
    space = feature_space(table, work_dir)
    encoded = _cached_table(
        spark, os.path.join(work_dir, "encoded"), lambda: encoding.encode(table, space.encoder, [LABEL])
    )
    runs = ModelRuns(
        spark, encoded, space, os.path.join(work_dir, "runs"), per_selection_split=True, seeded=False
    )
    return stage(spark, out, lambda: runs.leaderboard().coalesce(1))
