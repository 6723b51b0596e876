"""Incremental ingestion of delivered flight CSV files with Structured Streaming.

Files land whole in a landing folder (for instance by an atomic rename) and
are picked up oldest first. The stream itself only lists new files (a
``binaryFile`` source whose content is never read); each micro-batch then
reads its files with the batch reader, numbering lines per file split
(:func:`tarmac.plans.ingest.read_flight_csv_files`), and writes the typed
rows under its batch id. The checkpoint records which files each batch
took; each batch writes a new attempt folder under its batch id and readers
take one completed attempt per batch, so every file's rows appear exactly
once however often the job stops and restarts, and nothing is deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans.ingest import INGEST_FLIGHT_FILES_SQL, read_flight_csv_files
from tarmac.streaming.batches import compacted_name, pieces
from tarmac.streaming.departures import LATEST_FILE
from tarmac.workspace import write_attempt


def new_files(spark: SparkSession, landing: str, files_per_batch: int = 16) -> DataFrame:
    """Paths of files arriving under ``landing``, oldest first, contents unread."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", LATEST_FILE)
        .load(landing)
        .select("path")
    )


def start_ingest(
    spark: SparkSession, landing: str, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the typed rows of every newly landed file under ``output/batch-<n>/attempt-*``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r["path"] for r in batch.collect())
        if not paths:
            return
        typed = read_flight_csv_files(batch.sparkSession, paths, root=landing)
        write_attempt(typed, os.path.join(output, f"batch-{batch_id:012d}"))

    writer = new_files(spark, landing).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested(spark: SparkSession, output: str) -> DataFrame:
    """The typed table written so far: the newest compacted table and one completed attempt per later batch."""
    from tarmac.plans.flight_schema import FLIGHT_SCHEMA

    compacted, batches = pieces(spark, output)
    done = batches if compacted is None else [compacted, *batches]
    if not done:
        keys = "file_name string, line_no long, "
        return spark.createDataFrame([], keys + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHT_SCHEMA))
    return spark.read.parquet(*done)


def compact(spark: SparkSession, output: str, rows_per_file: int = 5_000_000) -> bool:
    """Rewrite the typed table as few files ordered by flight month; returns whether there was anything to do.

    The new table is named after the last batch it holds. Readers turn to it
    once it is complete, and take only later batches beside it, so they never
    see a record twice or miss one, and ingestion goes on meanwhile. An
    interrupted run leaves an incomplete folder that readers pass over. The
    replaced pieces stay where they are; remove them when no reader that
    started earlier is left.
    """
    _, batches = pieces(spark, output)
    if not batches:
        return False
    rows = ingested(spark, output)
    order = [F.lpad("Year", 4, "0"), F.lpad("Month", 2, "0"), "file_name", "line_no"]
    laid_out = rows.repartitionByRange(max(1, -(-rows.count() // rows_per_file)), *order).sortWithinPartitions(*order)
    write_attempt(laid_out, os.path.join(output, compacted_name(batches[-1])))
    return True


def records_per_month(typed: DataFrame) -> DataFrame:
    """Records and files per flight month, as typed in the records."""
    return typed.groupBy("Year", "Month").agg(F.count("*").alias("rows"), F.count_distinct("file_name").alias("files"))


#: Records and files per flight month of the delivered lines, for comparison.
RECORDS_PER_MONTH_SQL = f"SELECT Year, Month, count(*) AS rows, count(DISTINCT file_name) AS files FROM ({INGEST_FLIGHT_FILES_SQL}) GROUP BY Year, Month"
