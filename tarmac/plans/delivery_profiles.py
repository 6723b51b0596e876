"""A profile of the growing flight history, brought up to date by each delivery.

The profile is kept as what it takes to go on: for every column its counts,
exact sums and extremes, and the values seen so far. A delivery is read once and
merged into that; earlier records are never read again. Each delivery adds a
folder of its own, complete only with its last table, so that an interrupted one
is simply repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.profiling import value_counts
from tarmac.plans.flight_schema import FLIGHT_COLUMNS, INT_COLUMNS, TEXT_COLUMNS
from tarmac.workspace import stage, stage_exists

#: Sums that merge, per column; squares of whole numbers are added up exactly.
_SUMS = ("rows", "missing", "n", "total", "squares")


def _facts(counts: DataFrame, by: list[str]) -> DataFrame:
    """Mergeable sums and extremes per column, from counts of its values."""
    number = F.when(F.col("column").isin(INT_COLUMNS), F.col("value").cast("long"))
    missing = F.col("value").isNull() | (F.col("column").isin(TEXT_COLUMNS) & (F.col("value") == "NA"))
    exact = lambda c: F.coalesce(F.sum(c.cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")
    return counts.groupBy(*by, "column").agg(
        F.sum("count").alias("rows"),
        F.coalesce(F.sum(F.when(missing, F.col("count"))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.when(number.isNotNull(), F.col("count"))), F.lit(0)).alias("n"),
        exact(number * F.col("count")).alias("total"),
        exact((number * number).cast("decimal(20,0)") * F.col("count").cast("decimal(17,0)")).alias("squares"),
        F.min(number).alias("low"),
        F.max(number).alias("high"),
    )


def _known_values(counts: DataFrame) -> DataFrame:
    missing = F.col("value").isNull() | (F.col("column").isin(TEXT_COLUMNS) & (F.col("value") == "NA"))
    return counts.where(~missing).select("column", "value").distinct()


def _statistics() -> list[Column]:
    """Mean, sample standard deviation and extremes from the exact sums."""
    n, total = F.col("n").cast("decimal(18,0)"), F.col("total")
    spread = (n * F.col("squares") - total * total).cast("double")
    return [
        F.try_divide(total.cast("double"), F.col("n")).alias("mean"),
        F.when(F.col("n") > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / F.col("n") / (F.col("n") - 1))).alias("stddev"),
        F.col("low").cast("double").alias("min"),
        F.col("high").cast("double").alias("max"),
    ]


def start_profile(history: DataFrame, folder: str) -> None:
    """Profile the history once, as the state that deliveries are merged into."""
    spark, first = history.sparkSession, os.path.join(folder, "delivery-000000")
    counts = stage(spark, os.path.join(first, "counts"), lambda: value_counts(history, FLIGHT_COLUMNS).withColumnRenamed("n", "count"))
    stage(spark, os.path.join(first, "values"), lambda: _known_values(counts))
    stage(spark, os.path.join(first, "sums"), lambda: _facts(counts, []).coalesce(1))


def _deliveries(spark: SparkSession, folder: str) -> list[str]:
    """The folders of all finished deliveries, the history first."""
    out: list[str] = []
    while stage_exists(spark, os.path.join(step := os.path.join(folder, f"delivery-{len(out):06d}"), "sums")):
        out.append(step)
    return out


def add_delivery(delivered: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Merge typed records of new files into the profile; returns the profile just after each file.

    ``files`` lists every ``file_name`` of the delivery, also those without
    records. They count in order of their names. One row per file and column:
    ``rows`` and ``missing`` values of the history so far, ``new_values`` that it
    did not hold before, and mean, standard deviation and extremes of numbers.
    """
    spark = delivered.sparkSession
    before = _deliveries(spark, folder)
    if not before:
        raise ValueError("start_profile has to come first")
    here = os.path.join(folder, f"delivery-{len(before):06d}")
    read = lambda step, name: stage(spark, os.path.join(step, name), None)
    counts = stage(spark, os.path.join(here, "counts"), lambda: value_counts(delivered, FLIGHT_COLUMNS, by=["file_name"]).withColumnRenamed("n", "count"))
    known = read(before[0], "values")
    for step in before[1:]:
        known = known.union(read(step, "values").select("column", "value"))
    first_seen = counts.join(_known_values(counts), ["column", "value"], "left_semi").groupBy("column", "value").agg(F.min("file_name").alias("file_name"))
    new = stage(spark, os.path.join(here, "values"), lambda: first_seen.join(known, ["column", "value"], "left_anti").select("column", "value", "file_name"))

    every = files.select("file_name").distinct().withColumn("column", F.explode(F.array(*map(F.lit, FLIGHT_COLUMNS))))
    added = every.join(_facts(counts, ["file_name"]), ["file_name", "column"], "left")
    so_far = Window.partitionBy("column").orderBy("file_name")
    old = read(before[-1], "sums").select("column", *[F.col(c).alias(f"old_{c}") for c in (*_SUMS, "low", "high")])
    sums = {c: (F.coalesce(F.sum(c).over(so_far), F.lit(0)) + F.coalesce(f"old_{c}", F.lit(0))).cast("decimal(38,0)" if c in ("total", "squares") else "long") for c in _SUMS}
    grown = added.join(F.broadcast(old), "column", "left").select(
        "file_name", "column", *[v.alias(c) for c, v in sums.items()],
        F.least(F.min("low").over(so_far), "old_low").alias("low"), F.greatest(F.max("high").over(so_far), "old_high").alias("high"),
    )
    fresh = new.groupBy("file_name", "column").agg(F.count("*").alias("new_values"))
    report = stage(spark, os.path.join(here, "report"), lambda: grown.join(fresh, ["file_name", "column"], "left"))
    stage(spark, os.path.join(here, "sums"), lambda: report.groupBy("column").agg(*[F.max_by(c, "file_name").alias(c) for c in (*_SUMS, "low", "high")]).coalesce(1))
    return report.select("file_name", "column", "rows", "missing", F.coalesce("new_values", F.lit(0)).alias("new_values"), *_statistics())
