"""Univariate feature selection by F-test p-value.

Scores come from sufficient statistics per feature position (Σx, Σx², Σxy
over the rows where the entry is non-zero), gathered with a partial/final
aggregate over the exploded non-zero entries, so the shuffle carries one small
record per (task, position) and a hot position is pre-aggregated everywhere.

Selectors at significance α over m positions:

* ``fpr`` keeps p < α;
* ``fwe`` (Bonferroni) keeps p < α / m;
* ``fdr`` (Benjamini–Hochberg) sorts p ascending (ties by position), finds
  the largest i with p(i) ≤ α·i/m and keeps the i smallest.

Null p-values (zero-variance positions) are never kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.distributions import f_one_pvalue

MODES = ("fpr", "fdr", "fwe")


def f_regression(stats: DataFrame, n: int, sum_y: float, sum_yy: float) -> DataFrame:
    """Pearson r, F = r²/(1 − r²)·(n − 2) and its p-value per position.

    ``stats`` holds ``position, sx, sxx, sxy`` (sums over all rows, absent
    entries being 0). A position whose centred sum of squares is zero (to
    rounding) has null r, f and p_value.
    """
    nn = float(n)
    syy = sum_yy - sum_y * sum_y / nn if n else 0.0
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / F.lit(nn)
    cxy = F.col("sxy") - F.col("sx") * F.lit(sum_y / nn if n else 0.0)
    degenerate = (cxx <= F.lit(1e-12) * F.col("sxx")) | (cxx <= 0) | F.lit(syy <= 0) | F.lit(n < 3)
    r = F.when(~degenerate, cxy / F.sqrt(cxx * F.lit(syy)))
    r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
    r2 = r * r
    f = F.when(r.isNotNull() & (r2 < 1.0), r2 / (F.lit(1.0) - r2) * F.lit(nn - 2.0)).when(
        r.isNotNull(), F.lit(float("inf"))
    )
    return stats.select(
        F.col("position").cast("int").alias("position"),
        r.alias("r"),
        f.alias("f"),
        f_one_pvalue(f, F.lit(nn - 2.0)).alias("p_value"),
    )


def select_positions(scores: DataFrame, width: int, alpha: float = 0.05) -> DataFrame:
    """``(mode, position)`` kept by the fpr, fdr and fwe selectors.

    The Benjamini–Hochberg step ranks all positions in one window; its size is
    the vector width, not the number of rows.
    """
    m = float(max(width, 1))
    scored = scores.where(F.col("p_value").isNotNull()).select("position", "p_value")
    fpr = scored.where(F.col("p_value") < alpha).select(F.lit("fpr").alias("mode"), "position")
    fwe = scored.where(F.col("p_value") < alpha / m).select(F.lit("fwe").alias("mode"), "position")
    ranked = scored.withColumn("i", F.row_number().over(Window.orderBy("p_value", "position")))
    passing = F.max(F.when(F.col("p_value") <= F.lit(alpha / m) * F.col("i"), F.col("i"))).over(
        Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    fdr = (
        ranked.withColumn("cut", passing)
        .where(F.col("cut").isNotNull() & (F.col("i") <= F.col("cut")))
        .select(F.lit("fdr").alias("mode"), "position")
    )
    return fpr.unionByName(fdr).unionByName(fwe)


def selection_summary(selected: DataFrame, width: int) -> DataFrame:
    """``(mode, n_selected, width)`` for every mode, zero counts included."""
    spark = selected.sparkSession
    modes = spark.createDataFrame([(m,) for m in MODES], "mode string")
    counts = selected.groupBy("mode").agg(F.count(F.lit(1)).alias("n"))
    return modes.join(counts, "mode", "left").select(
        "mode",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_selected"),
        F.lit(width).cast("long").alias("width"),
    )
