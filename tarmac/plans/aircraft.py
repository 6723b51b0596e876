"""Flights in the order in which each aircraft flew them.

Delays travel with the aircraft: a late arrival makes the next departure late.
An aircraft flies a few legs a day, so ordering its flights is cheap; rows whose
tail number names no aircraft are left out before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import clocks
from tarmac.plans.departures import distinct_departures

#: Tail numbers that stand for a missing one.
PLACEHOLDERS = ["", "NA", "0", "000000", "UNKNOW"]


def aircraft(tail: str = "TailNum") -> Column:
    """The aircraft that a tail number names, or null."""
    name = F.translate(F.trim(tail), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.when(~name.isin(PLACEHOLDERS), name)


def aircraft_rotations(clean: DataFrame, longest_break_hours: int = 8, late: int = 15) -> DataFrame:
    """One row per chain of flights of an aircraft, from cleaned flight records.

    A chain ends where the next scheduled departure is more than
    ``longest_break_hours`` after the previous one. ``breaks`` counts legs that
    start elsewhere than the last one ended, ``knock_on`` late arrivals directly
    after a late arrival. Rows without a real date, a valid scheduled departure
    or an aircraft take no part.
    """
    day = clocks.flight_date("Year", "Month", "DayofMonth")
    rows = clean.select(
        aircraft().alias("aircraft"),
        day.alias("day"),
        clocks.clock_hhmm("CRSDepTime").alias("clock"),
        (F.unix_date(day).cast("long") * 1440 + clocks.clock_minutes("CRSDepTime")).alias("minute"),
        "Origin",
        "Dest",
        "ArrDelay",
    ).where("aircraft is not null and minute is not null")
    flown = Window.partitionBy("aircraft").orderBy("minute", "Origin", "Dest", F.col("ArrDelay").asc_nulls_first())
    rows = rows.withColumns({"gap": F.col("minute") - F.lag("minute").over(flown), "was_at": F.lag("Dest").over(flown), "was_late": F.lag("ArrDelay").over(flown) >= late})
    begins = F.col("gap").isNull() | (F.col("gap") > longest_break_hours * 60)
    rows = rows.withColumns({"begins": begins, "place": F.row_number().over(flown)}).withColumn("chain", F.sum(F.col("begins").cast("long")).over(flown))
    goes_on = ~F.col("begins")
    return rows.groupBy("aircraft", "chain").agg(
        F.min_by("day", "place").alias("first_date"),
        F.min_by("clock", "place").alias("first_clock"),
        F.count("*").alias("legs"),
        F.min_by("Origin", "place").alias("first_origin"),
        F.max_by("Dest", "place").alias("last_dest"),
        F.count_if(goes_on & ~F.col("Origin").eqNullSafe(F.col("was_at"))).alias("breaks"),
        F.count_if(goes_on & F.col("was_late") & (F.col("ArrDelay") >= late)).alias("knock_on"),
    ).drop("chain")


def inbound_aircraft_delay(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The arrival delay last reported for each departure's aircraft before take-off.

    An as-of join in one sorted pass per aircraft: reports and take-offs are put
    on one time line, on which every take-off looks back to the latest report
    strictly before it, ties to the greatest ``dep_id``. Its own report, should
    it have come early, is passed over. One row per ``dep_id``; the three
    columns are null without such a report. Re-sent messages count once.
    """
    flown = distinct_departures(departures).select("dep_id", "received_at", aircraft().alias("aircraft"))
    known = flown.where("aircraft is not null")
    report = F.struct(F.col("reported_at").alias("at"), "dep_id", F.col("ArrDelay").alias("delay"))
    landed = arrivals.where("ArrDelay is not null").groupBy("dep_id").agg(F.min(report).alias("report")).join(known.select("dep_id", "aircraft"), "dep_id")
    before = F.lag("report").over(Window.partitionBy("aircraft").orderBy("report"))
    landed = landed.select("aircraft", F.col("report.at").alias("at"), F.lit(None).cast("long").alias("dep_id"), F.struct("report.*", before.alias("before")).alias("report"))
    asked = known.select("aircraft", F.col("received_at").alias("at"), "dep_id", F.lit(None).cast(landed.schema["report"].dataType).alias("report"))
    # At equal times take-offs come first, so they see only earlier reports.
    line = Window.partitionBy("aircraft").orderBy("at", F.col("report").isNotNull(), "report").rowsBetween(Window.unboundedPreceding, -1)
    seen = landed.union(asked).withColumn("last", F.last("report", ignorenulls=True).over(line)).where("dep_id is not null")
    own = F.col("last.dep_id") == F.col("dep_id")
    pick = lambda name: F.when(own, F.col(f"last.before.{name}")).otherwise(F.col(f"last.{name}"))
    found = seen.select("dep_id", pick("dep_id").alias("inbound_dep_id"), pick("at").alias("inbound_reported_at"), pick("delay").alias("inbound_arr_delay"))
    none = [F.lit(None).cast(found.schema[c].dataType) for c in found.columns[1:]]
    return found.union(flown.where("aircraft is null").select("dep_id", *none))
