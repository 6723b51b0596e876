"""Departure delays per airport and hour, kept up to date while take-off messages stream in.

A message counts for the hour of its scheduled departure, however late it comes,
and each departure counts once, however often its message is sent again. So the
ids seen and the running figures stay in the state store without a watermark;
they grow with the departures and live in RocksDB. Every micro-batch writes the
figures it changed; the latest ones of each hour are its current figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions import clocks
from tarmac.plans.modelling_table import clock_minutes_sql
from tarmac.plans.punctuality import FLIGHT_DATE_SQL
from tarmac.streaming.batches import compact_newest, newest_rows, write_batch
from tarmac.streaming.departures import use_rocksdb_state

_HOUR = ["Origin", "date", "hour"]
_SCHEMA = "Origin string, date date, hour int, departures long, late long, mean_dep_delay double"


def start_airport_delays(messages: DataFrame, output: str, checkpoint: str, available_now: bool = True, late: int = 15) -> StreamingQuery:
    """Keep the figures of every airport and hour under ``output``; messages without a real date or valid clock are left out."""
    use_rocksdb_state(messages.sparkSession)
    hour = F.floor(clocks.clock_minutes("CRSDepTime") / 60).cast("int")
    timed = messages.select("dep_id", "Origin", clocks.flight_date("Year", "Month", "DayofMonth").alias("date"), hour.alias("hour"), "DepDelay")
    once = timed.where("date is not null and hour is not null").dropDuplicates(["dep_id"])
    figures = once.groupBy(*_HOUR).agg(
        F.count("*").alias("departures"), F.count_if(F.col("DepDelay") >= late).alias("late"), F.avg("DepDelay").alias("mean_dep_delay")
    )
    writer = figures.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda changed, batch_id: write_batch(changed, output, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def airport_delays(spark: SparkSession, output: str) -> DataFrame:
    """The current figures: one row per airport, date and hour with a departure."""
    return newest_rows(spark, output, _HOUR, _SCHEMA).drop("batch_id")


def compact_airport_delays(spark: SparkSession, output: str) -> bool:
    """Rewrite the figures without outdated ones, so that reading stays fast."""
    return compact_newest(spark, output, _HOUR, _SCHEMA)


#: The figures after all messages of ``departures``.
AIRPORT_DELAYS_SQL = f"""
SELECT Origin, date, hour, count(*) AS departures, count(*) FILTER (WHERE DepDelay >= 15) AS late, avg(DepDelay) AS mean_dep_delay
FROM (SELECT DISTINCT dep_id, Origin, {FLIGHT_DATE_SQL} AS date, {clock_minutes_sql('CRSDepTime')} // 60 AS hour, DepDelay FROM departures)
WHERE date IS NOT NULL AND hour IS NOT NULL GROUP BY Origin, date, hour
"""
