"""Shards: against a plain loop, and what moves when shards are appended."""

from collections import Counter

import xxhash
from pyspark.sql import functions as F

from tarmac.llm.shards import jump_shard, shard_documents, write_shards


def plain(key: int, shards: int) -> int:
    shard, following = 0, 0
    while following < shards:
        shard = following
        seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        part = ((xxhash.xxh64_intdigest(shard.to_bytes(8, "little"), seed) >> 11) + 1) * 2.0**-53
        following = int((shard + 1) / part)
    return shard


def test_shards_equal_a_plain_loop(spark):
    keys = spark.range(-300, 1500)
    for n in (1, 2, 24, 1000):
        assert all(r.shard == plain(r.id, n) for r in keys.withColumn("shard", jump_shard(F.col("id"), n)).collect())


def test_appended_shards_take_rows_only_into_themselves(spark):
    rows = spark.range(40_000).select(jump_shard(F.col("id"), 24).alias("a"), jump_shard(F.col("id"), 25).alias("b"), jump_shard(F.col("id"), 31).alias("c")).collect()
    assert all(r.a == r.b or r.b == 24 for r in rows) and all(r.a == r.c or r.c >= 24 for r in rows)
    assert 1300 < sum(r.b == 24 for r in rows) < 1900
    sizes = Counter(r.a for r in rows)
    assert len(sizes) == 24 and min(sizes.values()) > 1450 and max(sizes.values()) < 1900


def test_slots_have_no_gaps(spark, tmp_path):
    docs = spark.range(0, 5000, numPartitions=7).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("slot"), F.lit(None).cast("string").alias("shard"), F.lit("long " * 50).alias("text"), F.col("id").alias("row")
    )
    got = shard_documents(docs, 5)
    assert got.columns == ["doc_id", "text", "row", "shard", "slot"]
    rows = got.collect()
    assert sorted(r.row for r in rows) == list(range(5000))
    for s, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(n))
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    write_shards(got, str(tmp_path / "shards"), rows_per_file=400)
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 5
    assert shard_documents(docs.limit(0), 5).count() == 0
