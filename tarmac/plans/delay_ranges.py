"""Ranges that hold an arrival delay nine times in ten.

Split conformal calibration: the delay model is fitted on one part of the
history; the errors it makes on a second part, which it has never seen, give the
distance from an estimate to the ends of its range; a third part shows how often
the ranges hold. Nothing is assumed about how errors are distributed.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import imputation, modeling
from tarmac.plans import departures, pipeline
from tarmac.plans import modelling_table as mt
from tarmac.plans.flight_schema import LABEL, NUMERIC_COLUMNS
from tarmac.workspace import stage

#: Share of the history that the model is fitted on, and up to where the ranges are calibrated.
FITTED, CALIBRATED = 0.6, 0.8


@dataclass
class CalibratedModel:
    """A delay model with the errors that bound its ranges, and how often they held on rows kept aside."""

    model: PipelineModel
    fills: dict
    below: float
    above: float
    coverage: DataFrame

    def ranges(self, prepared: DataFrame, key: str = "dep_id") -> DataFrame:
        """Estimate and range of every prepared row."""
        estimate = F.col("prediction").cast("double")
        return self.model.transform(prepared).select(
            key, estimate.alias("predicted_arr_delay"), (estimate + self.below).alias("lower"), (estimate + self.above).alias("upper")
        )


def calibrate(clean: DataFrame, work_dir: str, level: float = 0.9) -> CalibratedModel:
    """Fit and calibrate on the deduplicated records ``clean``; stored under ``work_dir`` and reused.

    ``coverage`` has one row: the rows of the third part (``checked``) and the
    ``share`` whose delay lies in its range.
    """
    spark = clean.sparkSession
    rows = stage(spark, os.path.join(work_dir, "parts"), lambda: modeling.with_split(mt.derive_features(clean), seed=21))
    place = F.shiftrightunsigned("draw", 11) * F.lit(2.0**-53)
    fitted = rows.where(place < FITTED).drop("draw", "split", "fold")
    fills = imputation.collect_fills(mt.fill_values(fitted), NUMERIC_COLUMNS)
    table = stage(spark, os.path.join(work_dir, "fitted"), lambda: imputation.apply_fills(fitted, fills))
    model = departures.load_or_fit_delay_model(table, pipeline.feature_space(table, work_dir), os.path.join(work_dir, "model"))

    known = imputation.apply_fills(rows.where((place >= FITTED) & F.col(LABEL).isNotNull()), fills)
    errors = model.transform(known.withColumn("calibrates", place < CALIBRATED)).select("calibrates", (F.col(LABEL) - F.col("prediction")).alias("error"))
    errors = stage(spark, os.path.join(work_dir, "errors"), lambda: errors)
    n = errors.where("calibrates").count()
    if not n:
        raise ValueError("no row with a known delay is left to calibrate the ranges")
    tail = (1 - level) / 2
    ends = [max(0.0, (n + 1) * tail - 1) / n, min(1.0, (n + 1) * (1 - tail) / n)]
    below, above = errors.where("calibrates").agg(F.percentile_approx("error", ends, 100_000)).first()[0]
    below, above = min(below, 0.0), max(above, 0.0)
    held = errors.where("not calibrates").agg(F.count("*").alias("checked"), F.avg(F.col("error").between(below, above).cast("double")).alias("share"))
    coverage = stage(spark, os.path.join(work_dir, "coverage"), lambda: held.coalesce(1))
    return CalibratedModel(model, fills, below, above, coverage)
