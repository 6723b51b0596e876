"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

from __future__ import annotations

import os
from tarmac.plans import modelling_table as mt
from tests.conftest import data_dir


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_filters_are_pushed_into_the_scan(spark):
    flights = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flights.parquet"))
    plan = _plan(mt.prefill_table(flights))
    assert "PushedFilters: [IsNotNull(Cancelled), IsNotNull(CRSElapsedTime), EqualTo(Cancelled,0), GreaterThan(CRSElapsedTime,0)]" in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "ArrTime" not in read_schema.replace("CRSArrTime", "") and "LateAircraftDelay" not in read_schema
