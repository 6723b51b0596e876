"""Missing-value imputation.

Fill values are computed by distributed aggregates whose results are sized
by the number of columns (means) or categories (value counts); only the final
one value per column reaches the driver, where it becomes a literal of
``na.fill``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.profiling import value_counts


def truncated_mean_fills(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column: the non-null mean truncated toward zero, and its null count.

    Returns ``(column, fill_value, n_filled)`` with the fill value as plain
    decimal text (``30``, ``-2``), null when the column is all null.
    """
    aggs = []
    for c in cols:
        aggs.append(F.avg(F.col(c)).cast("long").cast("string").alias(f"{c}__fill"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
    row = df.agg(*aggs)
    stacked = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__fill").alias("fill_value"),
            F.col(f"{c}__nulls").cast("long").alias("n_filled"),
        )
        for c in cols
    ]
    return row.select(F.explode(F.array(*stacked)).alias("s")).select("s.*")


def fills_of_counts(counts: DataFrame, strategy: str = "mode") -> DataFrame:
    """As :func:`text_fills`, from ``column, value, n`` instead of rows; a value may occur once only."""
    non_null = F.col("value").isNotNull()
    if strategy == "mode":
        best = F.min(
            F.when(non_null, F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value")))
        )["value"]
    elif strategy == "max":
        best = F.max(F.col("value"))
    else:
        raise ValueError(f"unknown text fill strategy {strategy!r}; use 'mode' or 'max'")
    return counts.groupBy("column").agg(
        best.alias("fill_value"),
        F.coalesce(F.sum(F.when(~non_null, F.col("n"))), F.lit(0)).cast("long").alias("n_filled"),
    )


def text_fills(df: DataFrame, cols: Sequence[str], strategy: str = "mode") -> DataFrame:
    """Per text column: the fill value and its null count.

    ``'mode'``: the most frequent non-null value, ties to the smallest by code
    point. ``'max'``: the greatest non-null value regardless of frequency. A
    column with no non-null value gets a null fill value.
    """
    return fills_of_counts(value_counts(df, cols), strategy)


def collect_fills(fills: DataFrame, numeric: Sequence[str] = ()) -> dict:
    """Bring a ``(column, fill_value, ...)`` table to the driver as a dict.

    Numeric columns get integer values back; null fill values are left out,
    so those columns keep their nulls.
    """
    out = {}
    for row in fills.select("column", "fill_value").collect():
        if row["fill_value"] is None:
            continue
        out[row["column"]] = int(row["fill_value"]) if row["column"] in numeric else row["fill_value"]
    return out


def apply_fills(df: DataFrame, fills: dict) -> DataFrame:
    """Replace nulls column by column with the given literal values."""
    return df.na.fill(fills) if fills else df
