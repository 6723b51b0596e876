"""Edge cases of the column expressions and the delimited-line parser."""

from __future__ import annotations

import math

from tarmac.functions import clocks


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_weekday_names_exact_lookup(spark):
    got = [r[0] for r in _one_col(spark, ["1", "7", "8", "17", None, "0"]).select(clocks.weekday_name("c")).collect()]
    assert got == ["Monday", "Sunday", None, None, None, None]


def test_date_key_skips_nulls(spark):
    df = spark.createDataFrame([("2008", "1", "3"), ("2008", None, "3")], "y string, m string, d string")
    assert [r[0] for r in df.select(clocks.date_key("y", "m", "d")).collect()] == ["2008/1/3", "2008/3"]


def test_clock_rendering_pads_to_four_digits(spark):
    got = [r[0] for r in _one_col(spark, ["930", "45", "5", "2400", "1275", "NA", None, "0"]).select(clocks.clock_hhmm("c")).collect()]
    assert got == ["09:30", "00:45", "00:05", None, None, None, None, "00:00"]


def test_day_part_boundaries(spark):
    values = ["600", "601", "1200", "1201", "1700", "1701", "2000", "2001"]
    got = [r[0] for r in _one_col(spark, values).select(clocks.day_part("c")).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night"]


def test_day_part_of_invalid_clocks_is_night_without_error(spark):
    values = ["2400", "2510", "1275", "NA", None, "-15", "24OO", "9999", ""]
    got = [r[0] for r in _one_col(spark, values).select(clocks.day_part("c")).collect()]
    assert got == ["Night"] * len(values)


LAYOUT = [("s1", "string"), ("i1", "int"), ("i2", "int"), ("s2", "string")]


def test_f_tail_matches_closed_forms():
    from tarmac.functions.distributions import f_one_sf

    for f in [0.0, 0.3, 1.0, 4.0, 25.0]:
        assert math.isclose(f_one_sf(f, 1), 1 - 2 / math.pi * math.atan(math.sqrt(f)), rel_tol=1e-10, abs_tol=1e-14)
        assert math.isclose(f_one_sf(f, 2), 1 - math.sqrt(f / (f + 2)), rel_tol=1e-10, abs_tol=1e-14)
        # The normal tail is only the limit; at t = 5 and 10⁶ degrees of
        # freedom the Student tail is still about 1.7·10⁻⁴ heavier.
        normal = math.erfc(math.sqrt(f) / math.sqrt(2))
        assert math.isclose(f_one_sf(f, 1e6), normal, rel_tol=1e-3, abs_tol=1e-12)
