"""Headed CSV files read with Spark's CSV reader under a declared schema.

The schema is declared, never inferred; fields bind by position; any number
of paths (plain or BZ2, chosen by extension) forms one table with duplicates
kept. In permissive mode a field that fails to parse becomes null and the
rest of the row survives; short rows are null-padded and long rows cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def read_csv_typed(
    spark: SparkSession,
    paths: Sequence[str] | str,
    schema: StructType,
    na_strings: bool = False,
) -> DataFrame:
    """Read headed CSV files under ``schema``.

    With ``na_strings=True`` the ``NA`` token is null in text columns too
    (in integer columns it is a parse failure and null either way).
    """
    reader = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("emptyValue", "")
    )
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    if na_strings:
        df = df.select(
            *[
                F.nullif(F.col(f.name), F.lit("NA")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                for f in schema.fields
            ]
        )
    return df
