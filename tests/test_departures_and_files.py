"""Departure preparation and the file manifest on small made-up rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from tarmac.plans import pipeline
from tests.conftest import data_dir

DEP_SCHEMA = (
    "dep_id long, received_at timestamp, Year string, Month string, DayofMonth string, DayOfWeek string, "
    "DepTime string, CRSDepTime string, CRSArrTime string, UniqueCarrier string, FlightNum string, "
    "TailNum string, CRSElapsedTime int, DepDelay int, Origin string, Dest string, Distance int, TaxiOut int"
)


def test_train_only_layout_knows_only_training_categories(spark):
    flights = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flights.parquet"))
    work = tempfile.mkdtemp(prefix="tarmac-train-only-")
    inputs = pipeline.train_only_inputs(flights, work)
    train_tails = {r[0] for r in inputs.modelling.select("TailNum").distinct().collect()}
    layout_tails = {r["value"] for r in inputs.space.layout_df.where(F.col("column") == "TailNum").collect()}
    assert layout_tails <= train_tails
    sides = {r["split"] for r in inputs.encoded.select("split").distinct().collect()}
    assert sides == {"train", "test"}
    assert inputs.encoded.where("split = 'test' AND ArrDelay IS NULL").count() == 0
