"""Streaming jobs restarted midway on small files written here."""

from __future__ import annotations

import os
import tempfile
import time

from tarmac.plans.flight_schema import FLIGHT_COLUMNS, HEADER_LINE
from tarmac.streaming import departures as dstream
from tarmac.streaming import file_ingest

SCHEMA = "dep_id long, DepDelay int, Origin string"


def test_dedup_emits_each_id_once_across_a_restart(spark):
    work = tempfile.mkdtemp(prefix="tarmac-stream-")
    landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "ckpt"))
    first = [(1, 5, "AAA"), (2, None, "BBB"), (1, 5, "AAA")]
    second = [(3, -2, "CCC"), (2, None, "BBB"), (1, 5, "AAA")]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "a"))
    stream = dstream.read_departure_stream(spark, landing + "/*", spark.createDataFrame([], SCHEMA).schema)
    dstream.start_dedup(stream, out, ckpt).awaitTermination()
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "b"))
    stream = dstream.read_departure_stream(spark, landing + "/*", spark.createDataFrame([], SCHEMA).schema)
    dstream.start_dedup(stream, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(out).collect())
    assert got == [(1, 5, "AAA"), (2, None, "BBB"), (3, -2, "CCC")]


def _write(path: str, lines: list[str], mtime: float) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def test_file_ingest_resumes_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="tarmac-ingest-")
    landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "ckpt"))
    # Made-up flight records: a normal line, a short line, and junk integers.
    row = "2022,1,3,1,930,925,1200,1150,AA,12,N1,150,145,120,10,5,ORD,DEN,900,5,20,0,NA,0,NA,NA,NA,NA,NA"
    t0 = time.time() - 100
    _write(os.path.join(landing, "m1", "a.csv"), [HEADER_LINE, row, "2022,1,3"], t0)
    file_ingest.start_ingest(spark, landing, out, ckpt).awaitTermination()
    _write(os.path.join(landing, "m2", "b.csv"), [HEADER_LINE, row.replace(",150,", ",1.5,"), row], t0 + 10)
    file_ingest.start_ingest(spark, landing, out, ckpt).awaitTermination()
    got = file_ingest.ingested(spark, out)
    keys = sorted((r["file_name"], r["line_no"]) for r in got.collect())
    assert keys == [("m1/a.csv", 1), ("m1/a.csv", 2), ("m2/b.csv", 1), ("m2/b.csv", 2)]
    assert got.columns == ["file_name", "line_no", *FLIGHT_COLUMNS]
    bad = got.where("file_name = 'm2/b.csv' AND line_no = 1").collect()[0]
    assert bad["ActualElapsedTime"] is None and bad["CRSElapsedTime"] == 145


def test_compaction_between_and_after_deliveries(spark):
    work = tempfile.mkdtemp(prefix="tarmac-compact-")
    landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "ckpt"))
    # Made-up flight records of several months.
    row = "2022,{},3,1,930,925,1200,1150,AA,12,N1,150,145,120,10,5,ORD,DEN,900,5,20,0,NA,0,NA,NA,NA,NA,NA"
    assert not file_ingest.compact(spark, out)
    t0 = time.time() - 100
    keys = lambda: sorted((r["file_name"], r["line_no"]) for r in file_ingest.ingested(spark, out).collect())
    for k in range(4):
        _write(os.path.join(landing, f"{k}.csv"), [HEADER_LINE, row.format(12 - k), row.format(k), row.format(k)], t0 + k)
        file_ingest.start_ingest(spark, landing, out, ckpt).awaitTermination()
        before = keys()
        assert len(before) == 3 * (k + 1)
        if k % 2:
            os.makedirs(os.path.join(out, "compacted-999999999999", "attempt-stopped"))  # a run that was interrupted
            assert file_ingest.compact(spark, out) and keys() == before
            assert not file_ingest.compact(spark, out)
            os.rename(os.path.join(out, "compacted-999999999999"), os.path.join(work, f"stopped-{k}"))
    assert len(file_ingest.ingested(spark, out).inputFiles()) == 1
    months = {r["Month"]: (r["rows"], r["files"]) for r in file_ingest.records_per_month(file_ingest.ingested(spark, out)).collect()}
    assert months == {"0": (2, 1), "1": (2, 1), "2": (2, 1), "3": (2, 1), "9": (1, 1), "10": (1, 1), "11": (1, 1), "12": (1, 1)}
