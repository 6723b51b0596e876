"""Tables that a stream extends by one folder per micro-batch.

A micro-batch writes ``batch-<n>/attempt-*`` and readers take one completed
attempt of each, so a replay adds nothing. Since such folders only ever grow in
number, they can be rewritten into one ``compacted-<n>`` table, named after the
last batch it holds; readers then take that table and later batches only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.workspace import completed_children, write_attempt


def write_batch(rows: DataFrame, output: str, batch_id: int) -> None:
    """Write the rows of one micro-batch, marked with ``batch_id``."""
    write_attempt(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), os.path.join(output, f"batch-{batch_id:012d}"))


def pieces(spark: SparkSession, output: str) -> tuple[str | None, list[str]]:
    """The newest compacted table, if any, and the batches that came after it."""
    done = {os.path.basename(os.path.dirname(path)): path for path in completed_children(spark, output)}
    compacted = max((name for name in done if name.startswith("compacted-")), default=None)
    covered = "" if compacted is None else compacted.replace("compacted-", "batch-")
    return done.get(compacted), [path for name, path in sorted(done.items()) if name.startswith("batch-") and name > covered]


def compacted_name(last_batch: str) -> str:
    """The folder for a compacted table whose last batch was read from the path ``last_batch``."""
    return os.path.basename(os.path.dirname(last_batch)).replace("batch-", "compacted-")


def newest_rows(spark: SparkSession, output: str, keys: list[str], schema: str) -> DataFrame:
    """Of every key the row that the latest micro-batch wrote, with its ``batch_id``; ``schema`` names the other columns."""
    compacted, later = pieces(spark, output)
    done = later if compacted is None else [compacted, *later]
    schema = f"{schema}, batch_id long"
    if not done:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*done)
    newest = F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), "batch_id")
    return rows.groupBy(*keys).agg(newest.alias("newest")).select(*keys, "newest.*")


def compact_newest(spark: SparkSession, output: str, keys: list[str], schema: str) -> bool:
    """Rewrite a table read by :func:`newest_rows` without the rows that later batches replaced; false if there is nothing to do.

    The stream may go on meanwhile. An interrupted run leaves an incomplete
    folder that readers pass over. The replaced folders stay where they are.
    """
    _, later = pieces(spark, output)
    if not later:
        return False
    # Batches that finish after this listing may be read too; they are read again later, which changes nothing.
    write_attempt(newest_rows(spark, output, keys, schema), os.path.join(output, compacted_name(later[-1])))
    return True
