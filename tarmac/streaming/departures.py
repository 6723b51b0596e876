"""Structured Streaming jobs over take-off messages.

Messages arrive as files in a landing folder, read oldest first. Both jobs
keep their progress in a checkpoint folder, so a stopped job restarts where it
left off, and both write idempotently, so a replayed micro-batch never
duplicates output.

* :func:`start_dedup` passes each departure on exactly once: the streaming
  ``dropDuplicates`` keeps every emitted dep_id in the state store (use the
  RocksDB provider for large id sets), with no watermark, because a copy may
  arrive arbitrarily late. The file sink commits each batch exactly once.
* :func:`start_scoring` prepares and scores every message with a model fitted
  beforehand and writes each micro-batch's scores under its batch id (a
  replay adds an identical attempt, never replaces files);
  :func:`latest_scores` reads one completed attempt per batch and keeps one
  upserted score per dep_id, the latest batch winning.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarmac.plans import departures as dep
from tarmac.streaming.batches import compact_newest, newest_rows, write_batch

#: Spark skips files older than the newest one by more than this; a late file must never be skipped.
LATEST_FILE = "36500d"

_SCORES = "dep_id long, predicted_arr_delay double"


def read_departure_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 8) -> DataFrame:
    """Departure files of ``landing`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", LATEST_FILE)
        .parquet(landing)
    )


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk) unless a provider is set.

    The id set of an exact, watermark-free dedup grows with every departure
    ever seen; the default in-memory provider would hold it all on the heap.
    A restarted query keeps the provider recorded in its checkpoint.
    """
    current = spark.conf.get(_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_CONF, ROCKSDB_PROVIDER)


def start_dedup(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True, rocksdb: bool = True
) -> StreamingQuery:
    """Emit each dep_id once, from its first message, into parquet at ``output``."""
    if rocksdb:
        use_rocksdb_state(stream.sparkSession)
    deduped = stream.dropDuplicates(["dep_id"])
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_scoring(
    stream: DataFrame,
    model: PipelineModel,
    fills: dict,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each micro-batch of messages into ``output/batch-<n>/attempt-*``.

    A replayed batch writes a second attempt of the same scores; readers take
    one completed attempt per batch, so nothing is counted twice.
    """

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        prepared = dep.prepare_departure_features(batch, fills)
        write_batch(dep.score(prepared, model).select("dep_id", F.col("predicted_arr_delay").cast("double")), output, batch_id)

    writer = stream.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_scores(spark: SparkSession, output: str) -> DataFrame:
    """One score per dep_id: the one written by the latest micro-batch."""
    return newest_rows(spark, output, ["dep_id"], _SCORES).drop("batch_id")


def compact_scores(spark: SparkSession, output: str) -> bool:
    """Rewrite the scores of all finished micro-batches as one table, while scoring goes on."""
    return compact_newest(spark, output, ["dep_id"], _SCORES)
