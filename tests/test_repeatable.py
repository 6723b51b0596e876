"""Rows are split the same way whatever the cluster's settings, and odd lines are split at the right commas."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from tarmac.functions import clocks
from tarmac.functions.columns import strict_int
from tarmac.operators.modeling import with_split
from tarmac.streaming import departures as dstream


def test_split_does_not_depend_on_partitions(spark):
    rows = spark.range(3000).select((F.col("id") % 700).alias("a"), F.when(F.col("id") % 3 > 0, F.lit("x")).alias("b"))
    sides = []
    for n in (4, 16):
        drawn = with_split(rows.repartition(n)).groupBy("a", "b", "split", "fold").count()
        sides.append({tuple(r) for r in drawn.collect()})
    assert sides[0] == sides[1]
    train = sum(r[4] for r in sides[0] if r[2] == "train")
    assert 1950 < train < 2250 and {r[3] for r in sides[0]} == {0, 1, 2}


def test_line_breaks_are_no_part_of_numbers_or_clocks(spark):
    df = spark.createDataFrame([("12\r",), ("7\n",), ("12",)], "t string")
    assert [tuple(r) for r in df.select(strict_int("t"), clocks.clock_minutes("t")).collect()] == [(None, None), (None, None), (12, 12)]


def test_files_with_an_old_timestamp_are_read(spark, tmp_path):
    schema = "dep_id long, DepDelay int"
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    for i, age in enumerate((0, 10 * 86400)):
        spark.createDataFrame([(i, i)], schema).coalesce(1).write.parquet(f"{landing}/{i}")
        for name in os.listdir(f"{landing}/{i}"):
            os.utime(f"{landing}/{i}/{name}", (time.time() - age,) * 2)
        stream = dstream.read_departure_stream(spark, landing + "/*", spark.createDataFrame([], schema).schema)
        dstream.start_dedup(stream, out, ckpt).awaitTermination()
    assert sorted(r.dep_id for r in spark.read.schema(schema).parquet(out).collect()) == [0, 1]
