"""How delay behaves at each airport, and how it spreads between them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import clocks


def level_shifts(values: np.ndarray, critical: float = 1.358) -> list[tuple[int, int]]:
    """Split a series wherever its level changed, as (first, end) of the parts.

    A part is cut where the cumulative sum of deviations from its mean is
    greatest, if that exceeds ``critical`` (the 5 % level of a Brownian bridge).
    """
    done, waiting = [], [(0, len(values))]
    while waiting:
        a, b = waiting.pop()
        x = values[a:b]
        spread = x.std(ddof=1) if len(x) > 1 and (x != x[0]).any() else 0.0
        if spread:
            reach = np.abs(np.cumsum(x - x.mean()))[:-1] / (spread * np.sqrt(len(x)))
            k = int(reach.argmax()) + 1
            if reach[k - 1] > critical:
                waiting += [(a + k, b), (a, a + k)]
                continue
        done.append((a, b))
    return done


def airport_delay_shifts(clean: DataFrame) -> DataFrame:
    """Periods of a steady mean departure delay at each airport, from cleaned flight records.

    Flights are first averaged per airport and date; what is searched for
    shifts is one row per date, whatever the traffic of the airport.
    """
    date = clocks.flight_date("Year", "Month", "DayofMonth").alias("date")
    daily = clean.where("DepDelay is not null").select("Origin", date, "DepDelay").where("date is not null").groupBy("Origin", "date").agg(F.avg("DepDelay").alias("x"))

    def split(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        dates, x = days["date"].to_numpy(), days["x"].to_numpy()
        parts = level_shifts(x)
        rows = [(key[0], dates[a], dates[b - 1], b - a, float(x[a:b].mean())) for a, b in parts]
        return pd.DataFrame(rows, columns=["Origin", "first_date", "last_date", "dates", "mean_delay"])

    return daily.groupBy("Origin").applyInPandas(split, "Origin string, first_date date, last_date date, dates long, mean_delay double")


def delay_spreading_airports(clean: DataFrame, passed_on: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Rank airports by the delay they pass on, counting what its receivers pass on in turn.

    Every airport credits its score to the airports its delay came from, in
    proportion to the minutes. The flights are summed per route by Spark; the
    scores are then the fixed point over the routes, of which there are at most
    the square of the number of airports, and in practice a few thousand.
    """
    delay = F.sum(F.greatest(F.coalesce("ArrDelay", F.lit(0)), F.lit(0)).cast("long")).alias("minutes")
    routes = clean.groupBy("Origin", "Dest").agg(delay).toPandas()
    names, place = np.unique(np.concatenate([routes["Origin"], routes["Dest"]]).astype(str), return_inverse=True)
    n, minutes = len(names), routes["minutes"].to_numpy(dtype=float)
    origin, dest = place[: len(routes)], place[len(routes) :]
    sent, received = np.bincount(origin, minutes, n), np.bincount(dest, minutes, n)
    share = minutes / np.where(received > 0, received, 1)[dest]
    score = np.full(n, 1 / max(n, 1))
    while n:
        new = (1 - passed_on) / n + passed_on * (np.bincount(origin, share * score[dest], n) + score[received == 0].sum() / n)
        change, score = np.abs(new - score).max(), new
        if change < tolerance / n:
            break
    rows = [(str(a), float(s), int(x), int(y)) for a, s, x, y in zip(names, score, sent, received)]
    return clean.sparkSession.createDataFrame(rows, "airport string, score double, sent_minutes long, received_minutes long")
