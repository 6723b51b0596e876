"""Source mixing: draws against a plain inversion, shares against their targets."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.llm.source_mixing import mix_sources, repetition_rates, replicate, source_sizes


def test_counts_equal_plain_inversion(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("a")).alias("source"), F.lit("x").alias("copy"))
    rates = spark.createDataFrame([("a", 0.6), (None, 3.5)], "source string, rate double")
    got = Counter(r.doc_id for r in replicate(docs, rates, seed=5).collect())
    drawn = docs.select("doc_id", "source", (F.shiftrightunsigned(F.xxhash64("doc_id", "source", F.lit(5), F.lit(1)), 11) * 2.0**-53).alias("u"))
    for r in drawn.collect():
        mean = 0.6 if r.source else 3.5
        n, p = 0, math.exp(-mean)
        upto = p
        while upto <= r.u:
            n += 1
            p *= mean / n
            upto += p
        assert got[r.doc_id] == n


def test_large_and_zero_rates(spark):
    docs = spark.createDataFrame([(i, s) for i in range(30) for s in "abc"], "doc_id long, source string")
    rates = spark.createDataFrame([("a", 2000.0), ("b", 0.0)], "source string, rate double")
    got = Counter(r.source for r in replicate(docs, rates).collect())
    assert set(got) == {"a"} and got["a"] == pytest.approx(60_000, rel=0.03)


def test_output_has_target_shares(spark):
    rows = [(i, "word " * 20, "big" if i % 10 else "small") for i in range(20_000)] + [(1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = source_sizes(docs)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    out = replicate(docs, repetition_rates(sizes, weights), copy_col="copy_number")
    assert out.columns == ["doc_id", "text", "source", "copy_number"]
    n = Counter(r.source for r in out.select("source").collect())
    assert n["big"] == pytest.approx(10_000, rel=0.05) and n["small"] == pytest.approx(10_000, rel=0.05) and None not in n
    ids = [r.doc_id for r in out.select("doc_id").limit(500).collect()]
    assert ids != sorted(ids)


def test_rows_without_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, "same text", s) for s in "abcdefgh" for _ in range(2000)], "doc_id long, text string, source string")
    rates = spark.createDataFrame([(s, 1.0) for s in "abcdefgh"], "source string, rate double")
    out = replicate(docs, rates, copy_col="copy_number")
    n = Counter(r.source for r in out.collect())
    assert all(n[s] == pytest.approx(2000, rel=0.1) for s in "abcdefgh") and out.agg(F.max("copy_number")).first()[0] > 3


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
