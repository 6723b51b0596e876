"""Deal documents into shards by jump consistent hashing.

A key's place follows from the key and the number of shards alone, so there is
no ring or table to keep. Starting at shard 0, a key jumps ahead to the next
shard count at which it would move, which is drawn from a hash of the key and
the shard it is in; it stays where the next jump would lead past the last shard.
Appending a shard therefore moves only the keys that jump into it.

All steps are Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import read_table, stored


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, of ``key`` among ``shards``; a null key is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(shard: Column, _: Column | None = None) -> Column:
        part = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 1) * F.lit(2.0**-53)  # above 0, at most 1
        return F.when((shard + 1) / part < shards, F.floor((shard + 1) / part)).otherwise(shard)

    def jumps(start: Column, most: int, finish=lambda shard: shard) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, jump, finish)

    # A key jumps about ln(shards) times; the rare one that has not settled by then goes on for as long as it can.
    usual = min(shards, 8 + math.ceil(3 * math.log(shards)))
    settled = jumps(F.lit(0).cast("long"), usual, lambda s: F.when(jump(s) == s, s).otherwise(jumps(s, shards)))
    return settled.cast("int")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id") -> DataFrame:
    """All rows and columns of ``docs``, with the ``shard`` of each and its ``slot`` there.

    Rows with equal ids share a shard, also those without one. Slots count from
    0 without gaps, each used once per shard; they follow the order in which the
    rows are stored, so another run may number them differently. The rows are
    written once, sorted by shard within each task. Their numbers follow from
    the counts of each task and shard, so no shard ever passes through one task.
    Existing columns named ``shard`` or ``slot`` are replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*columns).alias("row"), jump_shard(F.col(id_col), shards).alias("shard"))
    rows = stored(rows.sortWithinPartitions("shard").withColumn("place", F.monotonically_increasing_id()), "sharded-documents")
    task = F.shiftright("place", 33)
    runs = rows.groupBy("shard", task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("shard", "task", (before - F.col("first")).alias("offset"))
    numbered = rows.withColumn("task", task).join(runs, ["shard", "task"])
    return numbered.select("row.*", "shard", (F.col("place") + F.col("offset")).alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write numbered documents as one folder per shard, in files of neighbouring slots."""
    piece = F.floor(F.col("slot") / rows_per_file)
    sharded.repartition("shard", piece).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Where each of the ``documents`` lies among the shards, its size, and where it would lie with one shard more."""
    text = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    return shard_documents(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
