"""Flight records to the twelve-column modelling table, and its profiles.

Stages, each a lazy DataFrame step:

1. leakage guard: drop the ten columns unknown at take-off;
2. validity: keep ``Cancelled = 0`` and ``CRSElapsedTime > 0`` (null fails),
   then drop the cancellation columns;
3. duplicate removal over the remaining 17 columns;
4. derivation: weekday names, the ``Year/Month/DayofMonth`` date key and the
   departure day part; the date parts, scheduled clocks and scheduled
   duration go;
5. imputation: truncated means for the four numeric columns, the most
   frequent value for the eight text columns.

With a work folder the pre-imputation table and the result are written as
parquet, so the fill statistics and every later consumer read the written
table instead of recomputing the shuffle behind the duplicate removal.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import clocks
from tarmac.operators import cleaning, imputation, profiling
from tarmac.plans.flight_schema import (
    CANCELLATION_COLUMNS,
    CATEGORICAL_COLUMNS,
    CLEAN_COLUMNS,
    CLOCK_COLUMNS,
    CORR_CANDIDATES,
    DATE_PART_COLUMNS,
    FLIGHT_FIELDS,
    FORBIDDEN_COLUMNS,
    LABEL,
    MODELLING_COLUMNS,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    PROFILED_NUMERIC,
    REDUNDANT_COLUMNS,
)
from tarmac.workspace import stage


# ---------------------------------------------------------------- cleaning


def filter_valid(flights: DataFrame) -> DataFrame:
    """Leakage guard and validity filters: the 17 clean columns, copies kept."""
    df = cleaning.drop_columns(flights, FORBIDDEN_COLUMNS)
    df = cleaning.keep_equal(df, "Cancelled", 0)
    df = cleaning.keep_positive(df, "CRSElapsedTime")
    return df.select(*CLEAN_COLUMNS)


def clean_flights(flights: DataFrame) -> DataFrame:
    """The deduplicated 17-column rows every profile and model starts from."""
    return cleaning.dedup_rows(filter_valid(flights))


def cleaning_funnel(flights: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Rows left after each cleaning stage: raw, not_cancelled, positive_elapsed, deduplicated.

    ``clean`` may pass the already deduplicated rows (for instance a stored
    stage) so the last count reads them instead of deduplicating again.
    """
    not_cancelled = F.col("Cancelled") == 0
    positive = not_cancelled & (F.col("CRSElapsedTime") > 0)
    counts = flights.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(not_cancelled).alias("not_cancelled"),
        F.count_if(positive).alias("positive_elapsed"),
    )
    first = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows"))
                    for s in ("raw", "not_cancelled", "positive_elapsed")
                ]
            )
        ).alias("s")
    ).select("s.*")
    dedup = (clean if clean is not None else clean_flights(flights)).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return first.unionByName(dedup.select(F.lit("deduplicated").alias("stage"), "rows"))


def duplicate_flight_records(flights: DataFrame) -> DataFrame:
    """Clean 17-column records that occur more than once, with their copies."""
    return cleaning.repeated_records(filter_valid(flights))


# ---------------------------------------------------------------- derivation


def derive_features(clean: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Weekday name, date key and departure day part; the twelve modelling columns, nulls kept.

    ``keep`` adds further columns computed from the clean ones.
    """
    derived = clean.select("*", *keep).withColumns(
        {
            "DayOfWeek": clocks.weekday_name("DayOfWeek"),
            "DepTime": clocks.day_part("DepTime"),
            "Date": clocks.date_key("Year", "Month", "DayofMonth"),
        }
    )
    added = [c for c in derived.columns if c not in (*clean.columns, "Date")]
    return derived.drop(*DATE_PART_COLUMNS, *REDUNDANT_COLUMNS).select(*MODELLING_COLUMNS, *added)


def prefill_table(flights: DataFrame) -> DataFrame:
    """The modelling rows just before nulls are filled."""
    return derive_features(clean_flights(flights))


def fill_values(prefill: DataFrame, text_strategy: str = "mode") -> DataFrame:
    """``(column, fill_value, n_filled)`` for the four numeric and eight text columns."""
    numeric = imputation.truncated_mean_fills(prefill, NUMERIC_COLUMNS)
    text = imputation.text_fills(prefill, CATEGORICAL_COLUMNS, text_strategy)
    return numeric.unionByName(text.select("column", "fill_value", "n_filled"))


def prepare(
    flights: DataFrame,
    work_dir: str | None = None,
    text_strategy: str = "mode",
    impute_label: bool = True,
    clean: DataFrame | None = None,
):
    """Build the modelling table; returns ``(table, fills)``.

    ``fills`` maps each column to the literal that replaced its nulls. With a
    ``work_dir`` the pre-imputation rows and the result are written there.
    ``impute_label=False`` drops rows whose label is missing instead of
    filling it with the mean, so no label is invented. ``clean`` may pass
    the already deduplicated 17-column rows to skip recomputing them.
    """

    def rows():
        base = derive_features(clean) if clean is not None else prefill_table(flights)
        return base if impute_label else base.where(F.col(LABEL).isNotNull())

    prefill = rows()
    if work_dir is not None:
        prefill = stage(flights.sparkSession, os.path.join(work_dir, "prefill"), rows)
    fills = imputation.collect_fills(fill_values(prefill, text_strategy), NUMERIC_COLUMNS)
    table = imputation.apply_fills(prefill, fills).select(*MODELLING_COLUMNS)
    if work_dir is not None:
        filled = table
        table = stage(flights.sparkSession, os.path.join(work_dir, "modelling"), lambda: filled)
    return table, fills


def prepare_modelling_table(flights: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Clean, derive and impute flight records into the twelve-column modelling table."""
    return prepare(flights, work_dir)[0]


# ---------------------------------------------------------------- reports


def delay_by_weekday_daypart(modelling: DataFrame) -> DataFrame:
    """Flights and mean imputed arrival delay per (weekday, departure day part)."""
    return modelling.groupBy("DayOfWeek", "DepTime").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(LABEL).cast("double").alias("mean_arr_delay"),
    )


def flight_time_features(flights: DataFrame) -> DataFrame:
    """Per flight: weekday name, date key, validated clocks and each clock's day part."""
    return flights.select(
        clocks.weekday_name("DayOfWeek").alias("weekday"),
        clocks.date_key("Year", "Month", "DayofMonth").alias("date_key"),
        clocks.clock_hhmm("DepTime").alias("dep_clock"),
        clocks.clock_hhmm("CRSDepTime").alias("crs_dep_clock"),
        clocks.clock_hhmm("CRSArrTime").alias("crs_arr_clock"),
        clocks.day_part("DepTime").alias("dep_part"),
        clocks.day_part("CRSDepTime").alias("crs_dep_part"),
        clocks.day_part("CRSArrTime").alias("crs_arr_part"),
    )


def clock_validity_report(flights: DataFrame) -> DataFrame:
    """Valid, missing, ``NA`` and invalid values per clock column, in one scan."""
    structs = []
    for c in CLOCK_COLUMNS:
        col = F.col(c)
        invalid = col.isNotNull() & (col != "NA") & clocks.clock_minutes(col).isNull()
        rows = F.count(F.lit(1)).cast("long")
        nulls = F.count_if(col.isNull()).cast("long")
        na = F.count_if(col == "NA").cast("long")
        bad = F.count_if(invalid).cast("long")
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                rows.alias("rows"),
                nulls.alias("null_count"),
                na.alias("na_count"),
                bad.alias("invalid_count"),
                F.count_if(col == "2400").cast("long").alias("midnight_2400"),
                (rows - nulls - na - bad).alias("valid_count"),
            )
        )
    return flights.agg(F.array(*structs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def describe_clean(clean: DataFrame) -> DataFrame:
    """count, mean, stddev, min, max of the five numeric columns of clean rows."""
    return profiling.describe_numeric(clean, PROFILED_NUMERIC)


def corr_with_label_clean(clean: DataFrame) -> DataFrame:
    """Pearson r of each candidate predictor with ArrDelay over clean rows."""
    pairs = [(c, LABEL) for c in CORR_CANDIDATES]
    return profiling.correlations(clean, pairs).select(F.col("column_a").alias("column"), "r_zero", "r_drop")


def corr_pairs_clean(clean: DataFrame) -> DataFrame:
    """Pearson r for the six pairs of candidate predictors over clean rows."""
    names = sorted(CORR_CANDIDATES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    return profiling.correlations(clean, pairs)


def describe_numeric_columns(flights: DataFrame) -> DataFrame:
    """count, mean, stddev, min, max of the five numeric columns of the clean rows."""
    return describe_clean(clean_flights(flights))


def corr_with_arrdelay(flights: DataFrame) -> DataFrame:
    """Pearson r of each candidate predictor with ArrDelay, nulls as zero and dropped."""
    return corr_with_label_clean(clean_flights(flights))


def corr_predictor_pairs(flights: DataFrame) -> DataFrame:
    """Pearson r for the six pairs of candidate predictors."""
    return corr_pairs_clean(clean_flights(flights))


def missing_value_counts(flights: DataFrame) -> DataFrame:
    """Nulls and exact ``NA`` text per column of the raw records."""
    return profiling.missing_counts(flights)


def category_value_counts(flights: DataFrame) -> DataFrame:
    """Rows per value of each categorical column before imputation, null included."""
    return profiling.value_counts(prefill_table(flights), CATEGORICAL_COLUMNS)


def imputation_fill_values(flights: DataFrame) -> DataFrame:
    """The value that fills nulls in each of the twelve columns, with its null count."""
    return fill_values(prefill_table(flights), "mode")


def categorical_fill_values_max(flights: DataFrame) -> DataFrame:
    """Greatest non-null value of each text column, the original job's fill rule."""
    return imputation.text_fills(prefill_table(flights), CATEGORICAL_COLUMNS, "max")


PREVIEW_ORDER = [
    "Date",
    "DayOfWeek",
    "DepTime",
    "UniqueCarrier",
    "FlightNum",
    "TailNum",
    "Origin",
    "Dest",
    "ArrDelay",
    "DepDelay",
    "Distance",
    "TaxiOut",
]


def preview_modelling_rows(modelling: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows in a fixed total order, ranked 1…n (a top-k, not a sort)."""
    order = [F.col(c).asc() for c in PREVIEW_ORDER]
    top = modelling.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *MODELLING_COLUMNS)


def imputed_quartiles(modelling: DataFrame) -> DataFrame:
    """Exact quartiles of the four imputed numeric columns."""
    return profiling.exact_quartiles(modelling, NUMERIC_COLUMNS)


def outlier_fences(modelling: DataFrame) -> DataFrame:
    """IQR fences of the four imputed numeric columns."""
    return profiling.iqr_fences(imputed_quartiles(modelling)).select("column", "q1", "q3", "lower", "upper")


def outlier_values(modelling: DataFrame) -> DataFrame:
    """Values outside the fences, per column, with their row counts."""
    return profiling.outlier_values(modelling, profiling.collect_fences(outlier_fences(modelling)))


def outlier_counts(modelling: DataFrame) -> DataFrame:
    """Outlying rows per imputed numeric column, all four present."""
    return profiling.outlier_counts(modelling, profiling.collect_fences(outlier_fences(modelling)))


def approx_quartiles(modelling: DataFrame) -> DataFrame:
    """Sketch-based quartiles and fences for tables too large for exact ranks."""
    return profiling.iqr_fences(profiling.approx_quartiles(modelling, NUMERIC_COLUMNS)).select(
        "column", "q1", "q3", "lower", "upper"
    )


def approx_category_cardinality(modelling: DataFrame) -> DataFrame:
    """Estimated categories per text column and the implied feature width."""
    return profiling.approx_cardinality(modelling, CATEGORICAL_COLUMNS)


def heavy_hitter_categories(modelling: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Categories holding at least ``min_share`` of the modelling rows."""
    return profiling.heavy_hitters(modelling, CATEGORICAL_COLUMNS, min_share)


def delay_by_carrier_route(modelling: DataFrame) -> DataFrame:
    """Flights, mean and median imputed arrival delay per carrier and origin–destination pair.

    A single aggregate keyed by (carrier, origin, destination): the hub
    airport's routes are pre-aggregated in every task before the shuffle, and
    the median comes from ``percentile_disc``, whose state per route is a
    value → count map rather than the route's rows.
    """
    return modelling.groupBy("UniqueCarrier", "Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(LABEL).cast("double").alias("mean_arr_delay"),
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {LABEL})").cast("double").alias("median_arr_delay"),
    )


# ---------------------------------------------------------------- checks


class QualityCheckFailed(RuntimeError):
    """Raised when the modelling table breaks a pre-training check."""


def modelling_table_quality_checks(modelling: DataFrame) -> DataFrame:
    """Pre-training gate: schema, no nulls, allowed categories, positive distance, not empty."""
    spark = modelling.sparkSession
    forbidden = set(FORBIDDEN_COLUMNS + CANCELLATION_COLUMNS + ["CRSElapsedTime"])
    cols_ok = list(modelling.columns) == MODELLING_COLUMNS and not forbidden & set(modelling.columns)
    any_null = F.lit(False)
    for c in modelling.columns:
        any_null = any_null | F.col(c).isNull()
    weekdays = list(clocks.WEEKDAY_NAMES.values())
    row = modelling.agg(
        F.count_if(any_null).cast("long").alias("no_nulls"),
        F.count_if(~F.coalesce(F.col("DayOfWeek").isin(weekdays), F.lit(False))).cast("long").alias("weekday_names"),
        F.count_if(~F.coalesce(F.col("DepTime").isin(list(clocks.DAY_PART_NAMES)), F.lit(False)))
        .cast("long")
        .alias("day_parts"),
        F.count_if(~F.coalesce(F.col("Distance") > 0, F.lit(False))).cast("long").alias("positive_distance"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )
    checks = ["no_nulls", "weekday_names", "day_parts", "positive_distance"]
    structs = [
        F.struct(F.lit(c).alias("check"), (F.col(c) == 0).alias("passed"), F.col(c).alias("failing_rows"))
        for c in checks
    ]
    structs.append(
        F.struct(F.lit("not_empty").alias("check"), (F.col("rows") > 0).alias("passed"), F.lit(0).cast("long").alias("failing_rows"))
    )
    data_checks = row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    schema_check = spark.createDataFrame([("columns", bool(cols_ok), 0)], "check string, passed boolean, failing_rows long")
    return schema_check.unionByName(data_checks)


def assert_quality(modelling: DataFrame) -> None:
    """Stop before training when any quality check fails."""
    failed = [r for r in modelling_table_quality_checks(modelling).collect() if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['check']} ({r['failing_rows']} rows)" for r in failed)
        raise QualityCheckFailed(f"modelling table failed checks: {detail}")


# ---------------------------------------------------------------- baselines


def carryover_baseline_metrics(modelling: DataFrame) -> DataFrame:
    """RMSE and R² of predicting ArrDelay by DepDelay over the modelling table."""
    y, yhat = F.col(LABEL).cast("double"), F.col("DepDelay").cast("double")
    sse = F.sum((y - yhat) * (y - yhat))
    n = F.count(F.lit(1))
    sst = F.var_pop(y) * n
    return modelling.agg(
        n.cast("long").alias("n"),
        F.sqrt(F.try_divide(sse, n)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(sse, F.when(sst > 0, sst))).alias("r2"),
    )


def ols_numeric_baseline(modelling: DataFrame) -> DataFrame:
    """In-sample least squares of ArrDelay on the three numeric predictors, with intercept.

    One aggregate gathers means and the centred cross-moments (numerically
    stable, mergeable); the 3×3 system is solved on the driver; a second scan
    scores the fit. Coefficients are null when the minimiser is not unique.
    """
    spark = modelling.sparkSession
    xs = NUMERIC_FEATURES
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("my")]
    aggs += [F.avg(c).alias(f"m_{c}") for c in xs]
    aggs += [F.covar_pop(a, b).alias(f"c_{a}_{b}") for i, a in enumerate(xs) for b in xs[i:]]
    aggs += [F.covar_pop(a, LABEL).alias(f"cy_{a}") for a in xs]
    m = modelling.agg(*aggs).collect()[0]
    schema = "intercept double, b_dep_delay double, b_taxi_out double, b_distance double, rmse double, r2 double"
    if not m["n"]:
        return spark.createDataFrame([(None,) * 6], schema)
    k = len(xs)
    sxx = np.zeros((k, k))
    for i, a in enumerate(xs):
        for j in range(i, k):
            sxx[i, j] = sxx[j, i] = m[f"c_{a}_{xs[j]}"]
    sxy = np.array([m[f"cy_{a}"] for a in xs])
    scale = np.sqrt(np.maximum(np.diag(sxx), 0.0))
    if np.any(scale == 0) or np.linalg.matrix_rank(sxx / np.outer(scale, scale), tol=1e-10) < k:
        return spark.createDataFrame([(None,) * 6], schema)
    beta = np.linalg.solve(sxx, sxy)
    intercept = m["my"] - float(np.dot(beta, [m[f"m_{c}"] for c in xs]))
    pred = F.lit(intercept)
    for b, c in zip(beta, xs):
        pred = pred + F.lit(float(b)) * F.col(c)
    err = F.col(LABEL) - pred
    n = F.count(F.lit(1))
    sse = F.sum(err * err)
    sst = F.var_pop(LABEL) * n
    fit = modelling.agg(
        F.sqrt(sse / n).alias("rmse"),
        (F.lit(1.0) - F.try_divide(sse, F.when(sst > 0, sst))).alias("r2"),
    )
    return fit.select(
        F.lit(float(intercept)).alias("intercept"),
        F.lit(float(beta[0])).alias("b_dep_delay"),
        F.lit(float(beta[1])).alias("b_taxi_out"),
        F.lit(float(beta[2])).alias("b_distance"),
        "rmse",
        "r2",
    )


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over views named after the tables (``flights``), stating
# what the queries above return; tests compare both.

_DROPPED = "ArrTime, ActualElapsedTime, AirTime, TaxiIn, Diverted, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, Cancelled, CancellationCode"

VALID_FLIGHTS_SQL = f"""
SELECT * EXCLUDE ({_DROPPED}) FROM flights WHERE Cancelled = 0 AND CRSElapsedTime > 0
"""

CLEAN_FLIGHTS_SQL = f"SELECT DISTINCT * FROM ({VALID_FLIGHTS_SQL})"


def clock_minutes_sql(c: str) -> str:
    padded = f"lpad({c}, 4, '0')"
    hh, mm = f"TRY_CAST(substr({padded}, 1, 2) AS INTEGER)", f"TRY_CAST(substr({padded}, 3, 2) AS INTEGER)"
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{1,4}}') AND {hh} <= 23 AND {mm} <= 59 THEN {hh} * 60 + {mm} END)"


def _day_part_sql(c: str) -> str:
    m = clock_minutes_sql(c)
    return (
        f"(CASE WHEN {m} > 360 AND {m} <= 720 THEN 'Morning' WHEN {m} > 720 AND {m} <= 1020 THEN 'Afternoon' "
        f"WHEN {m} > 1020 AND {m} <= 1200 THEN 'Evening' ELSE 'Night' END)"
    )


def _weekday_sql(c: str) -> str:
    return (
        f"(CASE {c} WHEN '1' THEN 'Monday' WHEN '2' THEN 'Tuesday' WHEN '3' THEN 'Wednesday' "
        f"WHEN '4' THEN 'Thursday' WHEN '5' THEN 'Friday' WHEN '6' THEN 'Saturday' WHEN '7' THEN 'Sunday' END)"
    )


def _hhmm_sql(c: str) -> str:
    padded = f"lpad({c}, 4, '0')"
    return f"(CASE WHEN {clock_minutes_sql(c)} IS NOT NULL THEN substr({padded}, 1, 2) || ':' || substr({padded}, 3, 2) END)"


PREFILL_SQL = f"""
SELECT {_weekday_sql('DayOfWeek')} AS DayOfWeek, {_day_part_sql('DepTime')} AS DepTime,
       UniqueCarrier, FlightNum, TailNum, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut,
       concat_ws('/', Year, Month, DayofMonth) AS Date
FROM ({CLEAN_FLIGHTS_SQL})
"""

_TEXT = ["DayOfWeek", "DepTime", "UniqueCarrier", "FlightNum", "TailNum", "Origin", "Dest", "Date"]
_NUM = ["ArrDelay", "DepDelay", "TaxiOut", "Distance"]

_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS n FROM prefill GROUP BY {c}" for c in _TEXT
)

IMPUTATION_FILL_VALUES_SQL = (
    f"WITH prefill AS ({PREFILL_SQL}), counts AS ({_VALUE_COUNTS_SQL})\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", CAST(CAST(trunc(avg({c})) AS BIGINT) AS VARCHAR) AS fill_value, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS n_filled FROM prefill"
        for c in _NUM
    )
    + "\nUNION ALL\n"
    + "SELECT \"column\", first(value ORDER BY n DESC, value ASC) FILTER (WHERE value IS NOT NULL) AS fill_value, "
    "CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS n_filled FROM counts GROUP BY \"column\""
)

CATEGORICAL_FILL_VALUES_MAX_SQL = (
    f"WITH prefill AS ({PREFILL_SQL}), counts AS ({_VALUE_COUNTS_SQL})\n"
    "SELECT \"column\", max(value) AS fill_value, "
    "CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS n_filled FROM counts GROUP BY \"column\""
)

CATEGORY_VALUE_COUNTS_SQL = (
    f"WITH prefill AS ({PREFILL_SQL})\nSELECT \"column\", value, CAST(n AS BIGINT) AS n FROM ({_VALUE_COUNTS_SQL})"
)

_FILLS_CTE = f"""
prefill AS ({PREFILL_SQL}),
counts AS ({_VALUE_COUNTS_SQL}),
modes AS (SELECT \"column\", first(value ORDER BY n DESC, value ASC) FILTER (WHERE value IS NOT NULL) AS v
          FROM counts GROUP BY \"column\"),
means AS (SELECT {", ".join(f"CAST(trunc(avg({c})) AS INTEGER) AS {c}" for c in _NUM)} FROM prefill)
"""

MODELLING_TABLE_SQL = (
    f"WITH {_FILLS_CTE}\nSELECT "
    + ", ".join(
        (
            f"coalesce(p.{c}, (SELECT v FROM modes WHERE \"column\" = '{c}')) AS {c}"
            if c in _TEXT
            else f"coalesce(p.{c}, (SELECT {c} FROM means)) AS {c}"
        )
        for c in MODELLING_COLUMNS
    )
    + "\nFROM prefill p"
)

PREPARE_MODELLING_TABLE_SQL = MODELLING_TABLE_SQL

DELAY_BY_WEEKDAY_DAYPART_SQL = f"""
SELECT DayOfWeek, DepTime, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay
FROM ({MODELLING_TABLE_SQL}) GROUP BY DayOfWeek, DepTime
"""

CLEANING_FUNNEL_SQL = f"""
SELECT 'raw' AS stage, count(*) AS rows FROM flights
UNION ALL SELECT 'not_cancelled', count(*) FROM flights WHERE Cancelled = 0
UNION ALL SELECT 'positive_elapsed', count(*) FROM flights WHERE Cancelled = 0 AND CRSElapsedTime > 0
UNION ALL SELECT 'deduplicated', count(*) FROM ({CLEAN_FLIGHTS_SQL})
"""

DUPLICATE_FLIGHT_RECORDS_SQL = f"""
SELECT *, count(*) AS copies FROM ({VALID_FLIGHTS_SQL}) GROUP BY ALL HAVING count(*) >= 2
"""

FLIGHT_TIME_FEATURES_SQL = f"""
SELECT {_weekday_sql('DayOfWeek')} AS weekday, concat_ws('/', Year, Month, DayofMonth) AS date_key,
       {_hhmm_sql('DepTime')} AS dep_clock, {_hhmm_sql('CRSDepTime')} AS crs_dep_clock,
       {_hhmm_sql('CRSArrTime')} AS crs_arr_clock, {_day_part_sql('DepTime')} AS dep_part,
       {_day_part_sql('CRSDepTime')} AS crs_dep_part, {_day_part_sql('CRSArrTime')} AS crs_arr_part
FROM flights
"""

CLOCK_VALIDITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS \"column\", count(*) AS rows, count(*) - count({c}) AS null_count,
       count(*) FILTER (WHERE {c} = 'NA') AS na_count,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> 'NA' AND {clock_minutes_sql(c)} IS NULL) AS invalid_count,
       count(*) FILTER (WHERE {c} = '2400') AS midnight_2400,
       count(*) FILTER (WHERE {clock_minutes_sql(c)} IS NOT NULL) AS valid_count
FROM flights"""
    for c in ["DepTime", "CRSDepTime", "ArrTime", "CRSArrTime"]
)

DESCRIBE_NUMERIC_COLUMNS_SQL = f"WITH clean AS ({CLEAN_FLIGHTS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM clean"
    for c in ["CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "TaxiOut"]
)


def _corr_sql(a: str, b: str) -> str:
    za, zb = f"coalesce({a}, 0)::DOUBLE", f"coalesce({b}, 0)::DOUBLE"
    return (
        f"(CASE WHEN var_samp({za}) > 0 AND var_samp({zb}) > 0 THEN corr({za}, {zb}) END) AS r_zero, "
        f"(CASE WHEN var_samp({a}::DOUBLE) FILTER (WHERE {b} IS NOT NULL) > 0 "
        f"AND var_samp({b}::DOUBLE) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({a}::DOUBLE, {b}::DOUBLE) END) AS r_drop"
    )


CORR_WITH_ARRDELAY_SQL = f"WITH clean AS ({CLEAN_FLIGHTS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {_corr_sql(c, 'ArrDelay')} FROM clean"
    for c in ["DepDelay", "CRSElapsedTime", "Distance", "TaxiOut"]
)

CORR_PREDICTOR_PAIRS_SQL = f"WITH clean AS ({CLEAN_FLIGHTS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_corr_sql(a, b)} FROM clean"
    for a, b in [
        ("CRSElapsedTime", "DepDelay"),
        ("CRSElapsedTime", "Distance"),
        ("CRSElapsedTime", "TaxiOut"),
        ("DepDelay", "Distance"),
        ("DepDelay", "TaxiOut"),
        ("Distance", "TaxiOut"),
    ]
)

PREVIEW_MODELLING_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {", ".join(PREVIEW_ORDER)}) AS INTEGER) AS rank, {", ".join(MODELLING_COLUMNS)}
FROM ({MODELLING_TABLE_SQL}) ORDER BY {", ".join(PREVIEW_ORDER)} LIMIT 10
"""

IMPUTED_QUARTILES_SQL = f"WITH m AS ({MODELLING_TABLE_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, CAST(quantile_disc({c}, 0.25) AS DOUBLE) AS q1, "
    f"CAST(quantile_disc({c}, 0.75) AS DOUBLE) AS q3 FROM m"
    for c in _NUM
)

OUTLIER_FENCES_SQL = f"""
SELECT \"column\", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM ({IMPUTED_QUARTILES_SQL})
"""

OUTLIER_VALUES_SQL = f"WITH m AS ({MODELLING_TABLE_SQL}), f AS ({OUTLIER_FENCES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS n FROM m, f WHERE f.\"column\" = '{c}' "
    f"AND ({c} < f.lower OR {c} > f.upper) GROUP BY {c}"
    for c in _NUM
)

OUTLIER_COUNTS_SQL = f"WITH m AS ({MODELLING_TABLE_SQL}), f AS ({OUTLIER_FENCES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} < f.lower OR {c} > f.upper) AS outliers, "
    f"count(*) AS rows FROM m, f WHERE f.\"column\" = '{c}'"
    for c in _NUM
)

MISSING_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) - count({c}) AS null_count, "
    + (f"count(*) FILTER (WHERE {c} = 'NA')" if t == "string" else "0")
    + " AS na_text_count FROM flights"
    for c, t in FLIGHT_FIELDS
)

CARRYOVER_BASELINE_METRICS_SQL = f"""
SELECT count(*) AS n, sqrt(avg((ArrDelay - DepDelay)::DOUBLE ^ 2)) AS rmse,
       CASE WHEN var_pop(ArrDelay) > 0 THEN 1 - sum((ArrDelay - DepDelay)::DOUBLE ^ 2) / (var_pop(ArrDelay) * count(*)) END AS r2
FROM ({MODELLING_TABLE_SQL})
"""

MODELLING_TABLE_QUALITY_CHECKS_SQL = f"""
WITH m AS ({MODELLING_TABLE_SQL})
SELECT 'columns' AS "check", true AS passed, 0::BIGINT AS failing_rows
UNION ALL SELECT 'no_nulls', count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in MODELLING_COLUMNS)}) = 0,
       count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in MODELLING_COLUMNS)}) FROM m
UNION ALL SELECT 'weekday_names', count(*) FILTER (WHERE coalesce(DayOfWeek NOT IN ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'), true)) = 0,
       count(*) FILTER (WHERE coalesce(DayOfWeek NOT IN ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'), true)) FROM m
UNION ALL SELECT 'day_parts', count(*) FILTER (WHERE coalesce(DepTime NOT IN ('Morning','Afternoon','Evening','Night'), true)) = 0,
       count(*) FILTER (WHERE coalesce(DepTime NOT IN ('Morning','Afternoon','Evening','Night'), true)) FROM m
UNION ALL SELECT 'positive_distance', count(*) FILTER (WHERE coalesce(Distance <= 0, true)) = 0,
       count(*) FILTER (WHERE coalesce(Distance <= 0, true)) FROM m
UNION ALL SELECT 'not_empty', count(*) > 0, 0 FROM m
"""

APPROX_CATEGORY_CARDINALITY_SQL = (
    f"WITH m AS ({MODELLING_TABLE_SQL}), d AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS approx_distinct FROM m" for c in _TEXT)
    + ")\nSELECT \"column\", approx_distinct, CAST(3 + sum(greatest(approx_distinct - 1, 0)) OVER () AS BIGINT) AS approx_width FROM d"
)

HEAVY_HITTER_CATEGORIES_SQL = (
    f"WITH m AS ({MODELLING_TABLE_SQL}), c AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS n FROM m GROUP BY {c}" for c in _TEXT)
    + ")\nSELECT \"column\", value, n AS approx_n FROM c WHERE value IS NOT NULL AND n >= 0.01 * (SELECT count(*) FROM m)"
)

DELAY_BY_CARRIER_ROUTE_SQL = f"""
SELECT UniqueCarrier, Origin, Dest, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay,
       CAST(quantile_disc(ArrDelay, 0.5) AS DOUBLE) AS median_arr_delay
FROM ({MODELLING_TABLE_SQL}) GROUP BY UniqueCarrier, Origin, Dest
"""
