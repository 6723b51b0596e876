"""Row and column cleaning: leakage guard, validity filters, duplicate removal.

All operators are lazy DataFrame transformations; Catalyst pushes the filters
into the scan and prunes the dropped columns. Duplicate removal is a hash
aggregate with a map-side partial step, so a record copied millions of times
collapses inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove the given columns (missing names are ignored)."""
    return df.drop(*cols)


def keep_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` equals ``value``; null fails the test."""
    return df.where(F.col(column) == F.lit(value))


def keep_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is strictly positive; zero and null go."""
    return df.where(F.col(column) > 0)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls compare equal."""
    return df.distinct()


def repeated_records(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Distinct records that occur at least twice, with their occurrence count."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(copies_col))
        .where(F.col(copies_col) >= 2)
    )
