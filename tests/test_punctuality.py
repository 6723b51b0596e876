"""Punctuality reports: a search over all pairs of flights, the SQL statements, and live figures across restarts."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from tarmac.plans import jobs, punctuality
from tarmac.streaming import airport_delays
from tarmac.streaming.departures import read_departure_stream
from tests.conftest import data_dir, duck, rows_equal

FLOWN = "UniqueCarrier string, Origin string, Dest string, Year string, Month string, DayofMonth string, CRSDepTime string, CRSArrTime string, DepDelay int, ArrDelay int"


def _clock(minute: int) -> str:
    return str(minute // 60 * 100 + minute % 60)


def test_missed_connections_equal_a_search(spark):
    r, rows, flights = random.Random(3), [], []
    for _ in range(500):
        day, off, on = r.randint(1, 3), r.randrange(0, 1440, 7), r.randrange(0, 1440, 7)
        delays = [r.choice([None, -20, 0, 5, 30, 90, 400]) for _ in range(2)]
        where = r.choice("XY"), r.choice("ABC"), r.choice("ABC")
        rows.append((*where, "2021", "1", str(day), _clock(off), _clock(on), *delays))
        flights.append((*where, day * 1440 + off, day * 1440 + on + 1440 * (on < off), *delays))
    odd = [("X", "A", "B", "2021", "2", "30", "900", "1000", 0, 0), ("X", "A", "B", "2021", "1", "1", "2400", "1000", 0, 0), ("X", "A", "B", "2021", "1", "1", "900", None, 0, 0)]
    want: dict = {}
    for carrier, _, here, _, lands, _, late in flights:
        for other, start, _, leaves, _, held, _ in flights:
            if other == carrier and start == here and None not in (late, held) and 30 <= leaves - lands <= 180:
                n = want.setdefault((here, carrier), [0, 0])
                n[0] += 1
                n[1] += leaves - lands + held - late < 30
    table = spark.createDataFrame(rows + odd, FLOWN)
    got = {(x.airport, x.carrier): [x.connections, x.missed] for x in punctuality.missed_connections(table).collect()}
    assert got == want and sum(m for _, m in want.values()) > 0
    assert punctuality.missed_connections(table.limit(0)).count() == 0


@pytest.mark.parametrize(
    "job,sql",
    [(jobs.missed_connections, punctuality.MISSED_CONNECTIONS_SQL), (jobs.monthly_on_time_report, punctuality.MONTHLY_ON_TIME_REPORT_SQL)],
    ids=["missed_connections", "monthly_on_time_report"],
)
def test_matches_duckdb(spark, job, sql):
    got, want = job(spark, data_dir("sf0.01")), duck("sf0.01").sql(sql)
    assert got.columns == want.columns
    ok, why = rows_equal([tuple(r) for r in got.collect()], want.fetchall())
    assert ok, why


def test_live_figures_are_corrected_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="tarmac-live-")
    landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "ckpt"))
    schema = "dep_id long, Origin string, Year string, Month string, DayofMonth string, CRSDepTime string, DepDelay int"
    message = lambda i, clock, delay, day="7": (i, "AAA", "2021", "3", day, clock, delay)
    deliveries = [
        [message(1, "905", 20), message(1, "905", 20), message(2, "1000", None), message(3, "900", 0, "32"), message(4, "2400", 0)],
        [message(1, "905", 20), message(5, "959", -5), message(6, "5", 15)],
        [message(2, "1000", None), message(7, "900", 0)],
    ]
    expected = [{9: (1, 1, 20.0), 10: (1, 0, None)}, {0: (1, 1, 15.0), 9: (2, 1, 7.5), 10: (1, 0, None)}, {0: (1, 1, 15.0), 9: (3, 1, 5.0), 10: (1, 0, None)}]
    figures = lambda: {x.hour: (x.departures, x.late, x.mean_dep_delay) for x in airport_delays.airport_delays(spark, out).collect()}
    assert figures() == {} and not airport_delays.compact_airport_delays(spark, out)
    for k, (rows, want) in enumerate(zip(deliveries, expected)):
        delivered = spark.createDataFrame(rows, schema)
        delivered.coalesce(1).write.parquet(os.path.join(landing, str(k)))
        stream = read_departure_stream(spark, landing + "/*", delivered.schema)
        airport_delays.start_airport_delays(stream, out, ckpt).awaitTermination()
        assert figures() == want
        if k == 1:
            assert airport_delays.compact_airport_delays(spark, out) and figures() == want
            assert not airport_delays.compact_airport_delays(spark, out)
