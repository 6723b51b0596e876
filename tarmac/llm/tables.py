"""Intermediate tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.workspace import materialize, new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back, which cuts its lineage."""
    return materialize(df, new_work_dir(df.sparkSession, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
