"""Delivery and monitoring reports on small made-up rows, and their laws on the test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac.plans import jobs
from tarmac.plans.flight_schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from tests.conftest import data_dir


def _records(spark, rows):
    """Made-up flight records: (file, line, month, flight number, tail number), all else null."""
    keys = "file_name string, line_no long, Month string, FlightNum string, TailNum string"
    df = spark.createDataFrame(rows, keys).withColumn("Year", F.lit("2023"))
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in FLIGHT_SCHEMA if f.name not in df.columns]
    return df.select("*", *rest).select("file_name", "line_no", *FLIGHT_COLUMNS)


def test_late_rows_agree_with_the_manifest(spark):
    d = data_dir("sf0.001")
    late = {r.file_name: r["count"] for r in jobs.late_record_reconciliation(spark, d).where("late").groupBy("file_name").count().collect()}
    assert late == {r.file_name: r.late_rows for r in jobs.flight_file_manifest(spark, d).collect() if r.late_rows}


def test_residuals_add_up_to_the_error_of_each_run(spark):
    d = data_dir("sf0.001")
    runs = jobs.model_inputs(spark, d).runs.summaries().where("rmse is not null").select("algorithm", "selection", "rmse")
    parts = F.col("n") * F.col("mean_residual") ** 2 + (F.col("n") - 1) * F.coalesce("stddev_residual", F.lit(0.0)) ** 2
    whole = jobs.residuals_by_category(spark, d).groupBy("algorithm", "selection", "column").agg(F.sum("n").alias("n"), F.sqrt(F.sum(parts) / F.sum("n")).alias("error"))
    rows = whole.join(runs, ["algorithm", "selection"]).collect()
    test_rows = {r.split: r.rows for r in jobs.train_test_split(spark, d).collect()}["test"]
    assert len(rows) == 8 * runs.count() and {r.n for r in rows} == {test_rows}
    assert all(math.isclose(r.error, r.rmse, rel_tol=1e-6) for r in rows)
