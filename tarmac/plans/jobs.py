"""Runnable jobs over a folder of parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``flights.parquet``, ``flight_files.parquet``,
``departures.parquet``) and returns the result as a DataFrame.

Tables written along the way (clean rows, modelling table, fitted feature
space, encoded split, model runs, typed and quarantined lines, scores) go
under the session's checkpoint folder (``spark.checkpoint.dir``), in a
folder keyed by the input files, so reports over the
same input share them and restarted jobs resume. Profiling reports fall back
to lazy computation when no checkpoint folder is set; model jobs need one.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import imputation, profiling, selection
from tarmac.plans import features as fs
from tarmac.plans import departures as dep
from tarmac.plans import aircraft, airports, backtest, delay_ranges, deliveries, delivery_profiles, ingest, monitoring, pipeline, punctuality
from tarmac.plans import modelling_table as mt
from tarmac.plans.flight_schema import CATEGORICAL_COLUMNS
from tarmac.plans.models import split_table
from tarmac.workspace import checkpoint_root, completed_attempt, materialize, new_work_dir, stage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table of the data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def optional_work_dir(spark: SparkSession, name: str) -> str | None:
    """A fresh work folder under the checkpoint root, or None when no root is set."""
    try:
        checkpoint_root(spark)
    except RuntimeError:
        return None
    return new_work_dir(spark, name)


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def modelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table, built once per input version and reused by every report.

    Without a checkpoint folder it is computed lazily instead.
    """
    try:
        work = shared_work_dir(spark, "flight-models", data_dir)
    except RuntimeError:
        return mt.prepare_modelling_table(flights(spark, data_dir))
    return pipeline.modelling_table(flights(spark, data_dir), work)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated 17-column rows, written once per input version (lazy without a checkpoint folder)."""
    try:
        work = shared_work_dir(spark, "flight-models", data_dir)
    except RuntimeError:
        return mt.clean_flights(flights(spark, data_dir))
    return pipeline.clean_table(flights(spark, data_dir), work)


def prefill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling rows just before nulls are filled, from the stored stage when there is one."""
    try:
        work = shared_work_dir(spark, "flight-models", data_dir)
    except RuntimeError:
        return mt.prefill_table(flights(spark, data_dir))
    pipeline.modelling_table(flights(spark, data_dir), work)
    return spark.read.parquet(completed_attempt(spark, os.path.join(work, "prefill")))


# ---------------------------------------------------------------- cleaning and profiling


def prepare_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, derive and impute the flight history into the modelling table."""
    return modelling(spark, data_dir)


def delay_by_weekday_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean arrival delay per weekday and departure day part."""
    return mt.delay_by_weekday_daypart(modelling(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning stage."""
    return mt.cleaning_funnel(flights(spark, data_dir), clean(spark, data_dir))


def duplicate_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records occurring more than once, with their copies."""
    return mt.duplicate_flight_records(flights(spark, data_dir))


def flight_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday names, date keys, validated clocks and day parts per flight."""
    return mt.flight_time_features(flights(spark, data_dir))


def clock_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, missing and invalid values per clock column."""
    return mt.clock_validity_report(flights(spark, data_dir))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the five numeric columns before imputation."""
    return mt.describe_clean(clean(spark, data_dir))


def corr_with_arrdelay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each candidate predictor with the arrival delay."""
    return mt.corr_with_label_clean(clean(spark, data_dir))


def corr_predictor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations between the candidate predictors."""
    return mt.corr_pairs_clean(clean(spark, data_dir))


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and ``NA`` text per raw flight column."""
    return mt.missing_value_counts(flights(spark, data_dir))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category of each text column before imputation."""
    return profiling.value_counts(prefill(spark, data_dir), CATEGORICAL_COLUMNS)


def imputation_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value and null count of each modelling column."""
    return mt.fill_values(prefill(spark, data_dir), "mode")


def categorical_fill_values_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest-value text fills, as the original job computed them."""
    return imputation.text_fills(prefill(spark, data_dir), CATEGORICAL_COLUMNS, "max")


def preview_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten modelling rows in a fixed order."""
    return mt.preview_modelling_rows(modelling(spark, data_dir))


def imputed_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the imputed numeric columns."""
    return mt.imputed_quartiles(modelling(spark, data_dir))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences of the imputed numeric columns."""
    return mt.outlier_fences(modelling(spark, data_dir))


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the IQR fences with their counts."""
    return mt.outlier_values(modelling(spark, data_dir))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outliers per imputed numeric column."""
    return mt.outlier_counts(modelling(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles and fences."""
    return mt.approx_quartiles(modelling(spark, data_dir))


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated categories per text column and the implied vector width."""
    return mt.approx_category_cardinality(modelling(spark, data_dir))


def heavy_hitter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories holding at least one percent of the modelling rows."""
    return mt.heavy_hitter_categories(modelling(spark, data_dir))


def delay_by_carrier_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean and median arrival delay per carrier and route."""
    return mt.delay_by_carrier_route(modelling(spark, data_dir))


def modelling_table_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-training checks of the modelling table."""
    return mt.modelling_table_quality_checks(modelling(spark, data_dir))


def carryover_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R² of predicting arrival delay by departure delay."""
    return mt.carryover_baseline_metrics(modelling(spark, data_dir))


def ols_numeric_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample least squares on the three numeric predictors."""
    return mt.ols_numeric_baseline(modelling(spark, data_dir))


# ---------------------------------------------------------------- delivered files


def flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_files")


def _output(spark: SparkSession, name: str) -> str | None:
    work = optional_work_dir(spark, name)
    return None if work is None else os.path.join(work, name)


def ingest_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV lines to the typed flight table, written under the work folder."""
    return ingest.ingest_flight_files(flight_files(spark, data_dir), _output(spark, "typed-flights"))


def ingest_na_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ingest_flight_files, with the ``NA`` token missing in text columns too."""
    return ingest.ingest_flight_files(
        flight_files(spark, data_dir), _output(spark, "typed-flights-na"), na_as_null=True
    )


def malformed_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of data lines with a wrong field count or a bad integer."""
    return ingest.malformed_flight_lines(flight_files(spark, data_dir), _output(spark, "quarantine"))


def flight_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, data rows, malformed and late records."""
    return ingest.flight_file_manifest(flight_files(spark, data_dir))


def merge_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and delivered files as one table of distinct records, written under the work folder."""
    work = shared_work_dir(spark, "merged-history", data_dir)
    delivered = ingest.ingest_flight_files(flight_files(spark, data_dir))
    return stage(spark, os.path.join(work, "merged"), lambda: deliveries.merge_flight_history(flights(spark, data_dir), delivered))


def late_record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and re-sent records with their earlier copies; counts per file are written beside them."""
    delivered = ingest.ingest_flight_files(flight_files(spark, data_dir))
    return deliveries.late_record_reconciliation(delivered, new_work_dir(spark, "late-records"))


def profile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the flight history just after each delivered file, kept up to date without reading it again."""
    work = new_work_dir(spark, "delivery-profiles")
    delivery_profiles.start_profile(flights(spark, data_dir), work)
    lines = flight_files(spark, data_dir)
    return delivery_profiles.add_delivery(ingest.ingest_flight_files(lines), lines, work)


# ---------------------------------------------------------------- features and models
# The model reports share one stored set of fitted inputs and finished runs
# per data folder, so asking for a second report resumes
# from the first instead of refitting.


# Part of every shared folder's name; raise it when stored tables change their meaning.
STORE_VERSION = 4

# Tables whose files key each shared work folder.
_INPUTS = {
    "flight-models": ("flights",),
    "train-only": ("flights",),
    "flight-leaderboard": ("flight_files",),
    "parity-leaderboard": ("flight_files",),
    "merged-history": ("flights", "flight_files"),
}


def _input_fingerprint(spark: SparkSession, data_dir: str, tables) -> str:
    """Path, size and modification time of every file of the given tables."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256(data_dir.rstrip("/").encode())
    entries = []
    for table in tables:
        root = jvm.org.apache.hadoop.fs.Path(os.path.join(data_dir, f"{table}.parquet"))
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            entries.append(f"{table}|missing")
            continue
        files = fs.listFiles(root, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    for e in sorted(entries):
        digest.update(e.encode())
    return digest.hexdigest()[:12]


def shared_work_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """A work folder under the checkpoint root, stable for one input version.

    Jobs over the same unchanged input share (and resume) their materialised
    tables there; a changed input file gets a new folder.
    Only the files of the tables the job reads are listed.
    """
    key = _input_fingerprint(spark, data_dir, _INPUTS[name])
    return os.path.join(checkpoint_root(spark), f"{name}-{key}-v{STORE_VERSION}")


def model_inputs(spark: SparkSession, data_dir: str) -> pipeline.ModelInputs:
    return pipeline.model_inputs(flights(spark, data_dir), shared_work_dir(spark, "flight-models", data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of each text column numbered by frequency."""
    return fs.category_index(modelling(spark, data_dir))


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of every position of the assembled feature vector."""
    return fs.feature_layout(modelling(spark, data_dir))


def normalized_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-normalised numerics and active indicators of every modelling row."""
    table = modelling(spark, data_dir)
    return fs.normalized_numeric_features(table, fs.fit_layout(table))


def feature_space(spark: SparkSession, data_dir: str) -> fs.FeatureSpace:
    """Layout, encoder, F-test scores and selections fitted on the modelling table."""
    return pipeline.feature_space(modelling(spark, data_dir), _model_work(spark, data_dir))


def f_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """F-test of every vector position against the arrival delay."""
    return feature_space(spark, data_dir).scores


def selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions kept by the fpr, fdr and fwe selectors."""
    return feature_space(spark, data_dir).selected


def selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions kept per selector, out of the full width."""
    space = feature_space(spark, data_dir)
    return selection.selection_summary(space.selected, space.width)


def selected_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept positions named by column and category."""
    return fs.selected_feature_names(feature_space(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on each side of the shared 70/30 split."""
    return pipeline.split_counts(model_inputs(spark, data_dir).encoded)


def linear_regression_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated elastic net on each selection."""
    return model_inputs(spark, data_dir).runs.linear_regression_cv()


def glm_regression_fwe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated Gaussian GLM on the fwe selection."""
    return model_inputs(spark, data_dir).runs.glm_regression_fwe()


def decision_tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated regression tree on each selection."""
    return model_inputs(spark, data_dir).runs.decision_tree_regression()


def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated random forest on each selection."""
    return model_inputs(spark, data_dir).runs.random_forest_regression()


def grid_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated RMSE of every grid point of every run."""
    return model_inputs(spark, data_dir).runs.grid_scores()


def best_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters of each run's winning model."""
    return model_inputs(spark, data_dir).runs.best_params()


def heldout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted delay of every test row under each model."""
    return model_inputs(spark, data_dir).runs.heldout_predictions()


def residuals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of every run's held-out residuals per category."""
    inputs = model_inputs(spark, data_dir)
    rows = split_table(inputs.modelling).where("split = 'test'")
    return monitoring.residuals_by_category(inputs.runs.predictions(), rows)


def flight_delay_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files to the ten-run leaderboard, resumable under its work folder."""
    work = shared_work_dir(spark, "flight-leaderboard", data_dir)
    typed = ingest.ingest_flight_files(flight_files(spark, data_dir), None)
    typed = stage(spark, os.path.join(work, "typed"), lambda: typed)
    return pipeline.flight_delay_leaderboard(typed.drop("file_name", "line_no"), work)


# ---------------------------------------------------------------- departures


def departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departures")


def _model_work(spark: SparkSession, data_dir: str) -> str:
    return shared_work_dir(spark, "flight-models", data_dir)


def prepared_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    fills = pipeline.history_fills(flights(spark, data_dir), _model_work(spark, data_dir))
    return dep.prepare_departure_features(departures(spark, data_dir), fills)


def prepare_departure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-off messages as model-ready rows with the history's fill values."""
    return prepared_departures(spark, data_dir)


def encode_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of each departure's normalised vector in the history's layout."""
    layout = feature_space(spark, data_dir).layout
    return dep.encode_departures(prepared_departures(spark, data_dir), layout)


def delay_model(spark: SparkSession, data_dir: str):
    """The arrival-delay model fitted on the flight history, stored for reuse."""
    path = os.path.join(_model_work(spark, data_dir), "departure-model")
    inputs = model_inputs(spark, data_dir)
    return dep.load_or_fit_delay_model(inputs.modelling, inputs.space, path)


def score_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated arrival delay of each departure at take-off, written under the work folder."""
    scores = dep.score(prepared_departures(spark, data_dir), delay_model(spark, data_dir))
    out = _output(spark, "departure-scores")
    return scores if out is None else materialize(scores, out)


def train_only_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-run leaderboard with fills, encoder and selectors fitted on training rows only."""
    return pipeline.train_only_leaderboard(flights(spark, data_dir), shared_work_dir(spark, "train-only", data_dir))


def original_job_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table built with the original job's derivation and fill rules."""
    from tarmac.plans import parity

    return parity.prepare_original(flights(spark, data_dir), optional_work_dir(spark, "parity-modelling"))


def original_job_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files to the original job's ten-run leaderboard, quirks included."""
    work = shared_work_dir(spark, "parity-leaderboard", data_dir)
    typed = stage(
        spark, os.path.join(work, "typed"), lambda: ingest.ingest_flight_files(flight_files(spark, data_dir), None)
    )
    return pipeline.original_job_leaderboard(typed.drop("file_name", "line_no"), work)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the delay model on each month of the flight history, trained on all earlier months."""
    return backtest.monthly_backtest(clean(spark, data_dir), os.path.join(_model_work(spark, data_dir), "backtest"))


def departure_delay_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate of each departure's arrival delay with a range that holds it nine times in ten.

    How often the ranges held on flights kept aside is stored beside the model, in ``ranges/coverage``.
    """
    calibrated = delay_ranges.calibrate(clean(spark, data_dir), os.path.join(_model_work(spark, data_dir), "ranges"))
    return calibrated.ranges(dep.prepare_departure_features(departures(spark, data_dir), calibrated.fills))


def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of flights of every aircraft, with missing legs and delays passed on."""
    return aircraft.aircraft_rotations(clean(spark, data_dir))


def inbound_aircraft_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrival delay last reported for each departure's aircraft before take-off."""
    return aircraft.inbound_aircraft_delay(departures(spark, data_dir), read_table(spark, data_dir, "arrivals"))


def airport_delay_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of a steady mean departure delay at each airport."""
    return airports.airport_delay_shifts(clean(spark, data_dir))


def delay_spreading_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports scored by the delay they pass on through the route network."""
    return airports.delay_spreading_airports(clean(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections that delays would have made passengers miss, per airport and carrier."""
    return punctuality.missed_connections(clean(spark, data_dir))


def monthly_on_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality per month and carrier over the history and all deliveries, each record counted once."""
    return punctuality.monthly_on_time_report(merge_flight_history(spark, data_dir))


def delay_model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named feature importances of the model that scores departures."""
    return dep.feature_importance(delay_model(spark, data_dir), feature_space(spark, data_dir))


def departure_score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the departure scores against the delays reported on landing."""
    arrivals = read_table(spark, data_dir, "arrivals")
    return monitoring.score_accuracy(score_departures(spark, data_dir), prepared_departures(spark, data_dir), arrivals)


def departure_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input of the departures has moved from the flight history."""
    return monitoring.input_drift(modelling(spark, data_dir), prepared_departures(spark, data_dir))


def retrain_with_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the delay model on the history with all deliveries merged in, and compare it with the old one.

    One row per training set. The refitted model stays under the shared work
    folder of the merged history, ready for scoring.
    """
    merged = merge_flight_history(spark, data_dir).drop("first_file")
    sets = {
        "history": (flights(spark, data_dir), _model_work(spark, data_dir)),
        "extended": (merged, shared_work_dir(spark, "merged-history", data_dir)),
    }
    reports = []
    for name, (rows, work) in sets.items():
        inputs = pipeline.model_inputs(rows, work)
        model = dep.load_or_fit_delay_model(inputs.modelling, inputs.space, os.path.join(work, "departure-model"))
        prepared = dep.prepare_departure_features(departures(spark, data_dir), pipeline.history_fills(rows, work))
        accuracy = monitoring.score_accuracy(dep.score(prepared, model), prepared, read_table(spark, data_dir, "arrivals"))
        trained = F.lit(inputs.modelling.count()).cast("long")
        reports.append(accuracy.select(F.lit(name).alias("training_set"), trained.alias("train_rows"), "compared", "rmse", "r2"))
    return reports[0].union(reports[1])
