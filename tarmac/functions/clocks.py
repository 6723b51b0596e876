"""Calendar and time-of-day column expressions.

Clock values arrive as unpadded ``hmm`` text (``5`` is 00:05, ``1430`` is
14:30). Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never raises on bad input, even with ANSI
mode on: invalid text becomes null (or the ``Night`` day part).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.columns import as_col

# ISO weekday number (1 = Monday) to weekday name.
WEEKDAY_NAMES = {
    "1": "Monday",
    "2": "Tuesday",
    "3": "Wednesday",
    "4": "Thursday",
    "5": "Friday",
    "6": "Saturday",
    "7": "Sunday",
}

# Day parts as half-open minute-of-day intervals (start, end]; all else is Night.
DAY_PARTS = (
    ("Morning", 6 * 60, 12 * 60),
    ("Afternoon", 12 * 60, 17 * 60),
    ("Evening", 17 * 60, 20 * 60),
)
NIGHT = "Night"
DAY_PART_NAMES = tuple(name for name, _, _ in DAY_PARTS) + (NIGHT,)

_CLOCK_PATTERN = r"\A[0-9]{1,4}\z"


def weekday_name(day_of_week) -> Column:
    """``'1'`` … ``'7'`` to ``Monday`` … ``Sunday``; any other text is null."""
    c = as_col(day_of_week)
    expr = None
    for number, name in WEEKDAY_NAMES.items():
        expr = F.when(c == number, F.lit(name)) if expr is None else expr.when(c == number, F.lit(name))
    return expr


def date_key(year, month, day) -> Column:
    """Date parts joined by ``/`` as stored (``2021/3/7``); null parts are skipped."""
    return F.concat_ws("/", as_col(year), as_col(month), as_col(day))


def _padded(clock) -> Column:
    return F.lpad(as_col(clock), 4, "0")


def clock_minutes(clock) -> Column:
    """Minute of the day of a valid ``hmm`` clock, else null.

    A clock is valid when its text is one to four ASCII digits that, padded on
    the left with zeros to ``hhmm``, give an hour of at most 23 and a minute of
    at most 59. ``2400`` is therefore invalid.
    """
    c = as_col(clock)
    padded = _padded(c)
    hours = F.substring(padded, 1, 2).cast("int")
    minutes = F.substring(padded, 3, 2).cast("int")
    valid = c.rlike(_CLOCK_PATTERN) & (hours <= 23) & (minutes <= 59)
    return F.when(valid, hours * 60 + minutes)


def clock_hhmm(clock) -> Column:
    """A valid clock rendered as ``HH:mm``; invalid or null clocks give null."""
    padded = _padded(clock)
    return F.when(
        clock_minutes(clock).isNotNull(),
        F.concat(F.substring(padded, 1, 2), F.lit(":"), F.substring(padded, 3, 2)),
    )


def day_part_of_minutes(minutes) -> Column:
    """Day part of a minute of the day; null falls through to Night."""
    m = as_col(minutes)
    expr = None
    for name, start, end in DAY_PARTS:
        cond = (m > start) & (m <= end)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(NIGHT))


def day_part(clock) -> Column:
    """Day part of an ``hmm`` clock: Morning, Afternoon, Evening or Night.

    Intervals are (06:00, 12:00], (12:00, 17:00] and (17:00, 20:00]; every
    other time, and every invalid or null clock, is Night.
    """
    return day_part_of_minutes(clock_minutes(clock))


def flight_date(year, month, day) -> Column:
    """The date of unpadded date parts, or null where they name no real day."""
    parts = [as_col(c) for c in (year, month, day)]
    digits = F.lit(True)
    for p in parts:
        digits = digits & p.rlike(_CLOCK_PATTERN)
    text = F.concat_ws("-", F.lpad(parts[0], 4, "0"), *[F.lpad(p.cast("int").cast("string"), 2, "0") for p in parts[1:]])
    return F.when(digits, F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
