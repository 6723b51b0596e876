"""Punctuality reports: minutes lost per carrier and month, and connections missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import clocks
from tarmac.plans.ingest import INGEST_FLIGHT_FILES_SQL
from tarmac.plans.modelling_table import CLEAN_FLIGHTS_SQL, clock_minutes_sql

#: Report columns and the record columns that hold the minutes lost to each cause.
CAUSES = {
    "carrier_minutes": "CarrierDelay",
    "weather_minutes": "WeatherDelay",
    "nas_minutes": "NASDelay",
    "security_minutes": "SecurityDelay",
    "late_aircraft_minutes": "LateAircraftDelay",
}


def _digits(column: str) -> Column:
    """The column as an integer where it is one to four ASCII digits, else null."""
    return F.when(F.col(column).rlike(r"\A[0-9]{1,4}\z"), F.col(column)).cast("int")


def monthly_on_time_report(records: DataFrame, late: int = 15) -> DataFrame:
    """Late, cancelled and diverted flights per month and carrier, and the minutes lost to each cause.

    ``records`` holds every flight record once. Records without a readable year
    and month take no part; a missing carrier is a carrier of its own.
    ``late_share`` is null where no flight arrived.
    """
    dated = records.withColumns({"in_year": _digits("Year"), "in_month": _digits("Month")}).where("in_year is not null and in_month is not null")
    totals = dated.groupBy("in_year", "in_month", "UniqueCarrier").agg(
        F.count("*").alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("diverted"),
        F.count("ArrDelay").alias("arrived"),
        F.count_if(F.col("ArrDelay") >= late).alias("late"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(name) for name, c in CAUSES.items()],
    )
    return totals.select(
        F.col("in_year").alias("year"),
        F.col("in_month").alias("month"),
        *["UniqueCarrier", "flights", "cancelled", "diverted", "arrived", "late"],
        F.try_divide(F.col("late"), F.col("arrived")).alias("late_share"),
        *CAUSES,
    )


def missed_connections(clean: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """How many of the connections that the schedule offered were lost to delays, per airport and carrier.

    A connection is an arriving and a departing flight of one carrier at one
    airport, ``shortest`` to ``longest`` minutes apart by schedule; it is missed
    when fewer than ``shortest`` minutes were left between them.

    The pairs of flights are counted, never listed. Flights are first counted by
    scheduled and actual minute. Every such group of arrivals then meets the
    scheduled minutes within reach, at most one row for each, and a running
    count along each scheduled minute tells how many departures had gone too
    early. So a busy hub costs as much as its minutes, not the square of its flights.
    """
    day = F.unix_date(clocks.flight_date("Year", "Month", "DayofMonth")).cast("long") * 1440
    off, on = clocks.clock_minutes("CRSDepTime"), clocks.clock_minutes("CRSArrTime")
    flown = clean.select(
        F.col("UniqueCarrier").alias("carrier"),
        "Origin",
        "Dest",
        "ArrDelay",
        "DepDelay",
        (day + off).alias("leaves"),
        (day + on + F.when(on < off, 1440).otherwise(0)).alias("lands"),
    ).where("leaves is not null and lands is not null")
    inbound = (
        flown.where("ArrDelay is not null")
        .groupBy(F.col("Dest").alias("airport"), "carrier", "lands", (F.col("lands") + F.col("ArrDelay")).alias("landed"))
        .agg(F.count("*").alias("arriving"))
    )
    outbound = (
        flown.where("DepDelay is not null")
        .groupBy(F.col("Origin").alias("airport"), "carrier", "leaves", (F.col("leaves") + F.col("DepDelay")).alias("at"))
        .agg(F.count("*").alias("leaving"))
    )
    # Blocks of `longest` minutes of arrival: a scheduled departure can be reached from one or two of them.
    block = lambda minute: F.floor(minute / longest)
    reach = F.sequence(block(F.col("leaves") - longest), block(F.col("leaves") - shortest))
    minutes = outbound.groupBy("airport", "carrier", "leaves").agg(F.sum("leaving").alias("flights")).withColumn("block", F.explode(reach))
    offered = (
        inbound.withColumn("block", block(F.col("lands")))
        .join(minutes, ["airport", "carrier", "block"])
        .where((F.col("leaves") - F.col("lands")).between(shortest, longest))
    )
    keys = ["airport", "carrier", "leaves"]
    ready = offered.select(*keys, (F.col("landed") + shortest).alias("at"), "arriving", "flights", F.lit(0).cast("long").alias("leaving"))
    left = outbound.select(*keys, "at", F.lit(0).cast("long").alias("arriving"), F.lit(0).cast("long").alias("flights"), "leaving")
    # At equal times passengers (leaving = 0) come first: a departure in that minute is still caught.
    so_far = Window.partitionBy(*keys).orderBy("at", "leaving").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ready.union(left).withColumn("gone", F.sum("leaving").over(so_far)).where("arriving > 0")
    return (
        counted.groupBy("airport", "carrier")
        .agg(F.sum(F.col("arriving") * F.col("flights")).alias("connections"), F.sum(F.col("arriving") * F.col("gone")).alias("missed"))
        .withColumn("missed_share", F.col("missed") / F.col("connections"))
    )


# ---------------------------------------------------------------- DuckDB statements


def _digits_sql(column: str) -> str:
    return f"(CASE WHEN regexp_full_match({column}, '[0-9]{{1,4}}') THEN TRY_CAST({column} AS INTEGER) END)"


#: The date of a flight record, null where its parts name no real day.
FLIGHT_DATE_SQL = (
    f"TRY_CAST(lpad({_digits_sql('Year')}::VARCHAR, 4, '0') || '-' || lpad({_digits_sql('Month')}::VARCHAR, 2, '0') "
    f"|| '-' || lpad({_digits_sql('DayofMonth')}::VARCHAR, 2, '0') AS DATE)"
)

MONTHLY_ON_TIME_REPORT_SQL = f"""
WITH merged AS (
    SELECT * FROM flights UNION BY NAME SELECT * EXCLUDE (file_name, line_no) FROM ({INGEST_FLIGHT_FILES_SQL})
)
SELECT {_digits_sql('Year')} AS year, {_digits_sql('Month')} AS month, UniqueCarrier, count(*) AS flights,
       count(*) FILTER (WHERE Cancelled = 1) AS cancelled, count(*) FILTER (WHERE Diverted = 1) AS diverted,
       count(ArrDelay) AS arrived, count(*) FILTER (WHERE ArrDelay >= 15) AS late,
       count(*) FILTER (WHERE ArrDelay >= 15) / nullif(count(ArrDelay), 0) AS late_share,
       {', '.join(f'CAST(coalesce(sum({c}), 0) AS BIGINT) AS {name}' for name, c in CAUSES.items())}
FROM merged WHERE {_digits_sql('Year')} IS NOT NULL AND {_digits_sql('Month')} IS NOT NULL GROUP BY 1, 2, 3
"""

MISSED_CONNECTIONS_SQL = f"""
WITH timed AS (
    SELECT UniqueCarrier, Origin, Dest, ArrDelay, DepDelay, ({FLIGHT_DATE_SQL} - DATE '1970-01-01') * 1440 AS day,
           {clock_minutes_sql('CRSDepTime')} AS dep_clock, {clock_minutes_sql('CRSArrTime')} AS arr_clock
    FROM ({CLEAN_FLIGHTS_SQL})
), flown AS (
    SELECT *, day + dep_clock AS leaves, day + arr_clock + CASE WHEN arr_clock < dep_clock THEN 1440 ELSE 0 END AS lands FROM timed
), offered AS (
    SELECT i.Dest AS airport, i.UniqueCarrier AS carrier, o.leaves - i.lands + o.DepDelay - i.ArrDelay < 30 AS missed
    FROM flown i JOIN flown o ON o.Origin = i.Dest AND o.UniqueCarrier = i.UniqueCarrier AND o.leaves - i.lands BETWEEN 30 AND 180
    WHERE i.ArrDelay IS NOT NULL AND o.DepDelay IS NOT NULL AND i.leaves IS NOT NULL AND o.lands IS NOT NULL
)
SELECT airport, carrier, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE missed) / count(*) AS missed_share
FROM offered GROUP BY airport, carrier
"""
