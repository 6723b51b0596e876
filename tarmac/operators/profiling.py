"""Statistical profiling: summaries, correlations, counts, quantiles, outliers.

Every statistic of a family is computed in one aggregate (one scan), results
are tidy DataFrames with one row per column or per (column, value), and no
operator gathers rows to the driver. Per-category work is a group-by with a
map-side partial aggregate, so a hot category is pre-aggregated in every task
before the shuffle. The few scalars that parameterise a later pass (IQR
fences) are sized by the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def value_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per (column, value), for each group ``by`` other columns if given; a null value is its own group.

    The columns are unpivoted into ``(column, value)`` pairs as text and
    counted with a partial/final hash aggregate.
    """
    as_text = df.select(*by, *[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot(list(by), list(cols), "column", "value")
    return long.groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("n"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min and max per numeric column, nulls ignored."""
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.count(F.col(c)).cast("long").alias("count"),
            F.avg(F.col(c)).cast("double").alias("mean"),
            F.stddev_samp(F.col(c)).cast("double").alias("stddev"),
            F.min(F.col(c)).cast("double").alias("min"),
            F.max(F.col(c)).cast("double").alias("max"),
        )
        for c in cols
    ]
    return df.agg(F.array(*structs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def pearson(x: Column, y: Column, nulls: str = "zero") -> Column:
    """Pearson correlation aggregate that is null instead of failing.

    ``nulls='zero'`` reads a null on either side as 0 over all rows;
    ``nulls='drop'`` uses only rows where both sides are present. The result
    is null when fewer than two rows take part or a side has zero variance.
    """
    if nulls == "zero":
        x, y = F.coalesce(x.cast("double"), F.lit(0.0)), F.coalesce(y.cast("double"), F.lit(0.0))
    elif nulls == "drop":
        both = x.isNotNull() & y.isNotNull()
        x, y = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    else:
        raise ValueError(f"nulls must be 'zero' or 'drop', not {nulls!r}")
    return F.try_divide(F.covar_samp(x, y), F.sqrt(F.var_samp(x) * F.var_samp(y)))


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``(column_a, column_b, r_zero, r_drop)`` for each pair, in one pass."""
    structs = [
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            pearson(F.col(a), F.col(b), "zero").alias("r_zero"),
            pearson(F.col(a), F.col(b), "drop").alias("r_drop"),
        )
        for a, b in pairs
    ]
    return df.agg(F.array(*structs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def missing_counts(df: DataFrame, na_token: str = "NA") -> DataFrame:
    """Per column: row count, nulls, and text values exactly equal to ``na_token``."""
    structs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        na = F.count_if(c == na_token) if isinstance(field.dataType, StringType) else F.lit(0)
        structs.append(
            F.struct(
                F.lit(field.name).alias("column"),
                F.count(F.lit(1)).cast("long").alias("rows"),
                F.count_if(c.isNull()).cast("long").alias("null_count"),
                na.cast("long").alias("na_text_count"),
            )
        )
    return df.agg(F.array(*structs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def _disc(p: float, c: str) -> Column:
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{c}`)")


def exact_quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """First and third quartiles as data values at ranks ⌈0.25·n⌉ and ⌈0.75·n⌉.

    ``percentile_disc`` keeps a value → count map per group, merged across
    tasks, so memory is bounded by distinct values, not rows.
    """
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.count(F.col(c)).cast("long").alias("n"),
            _disc(0.25, c).cast("double").alias("q1"),
            _disc(0.75, c).cast("double").alias("q3"),
        )
        for c in cols
    ]
    return df.agg(F.array(*structs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch: rank error at most n / accuracy."""
    structs = []
    for c in cols:
        q = F.percentile_approx(F.col(c), [0.25, 0.75], accuracy)
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                q[0].cast("double").alias("q1"),
                q[1].cast("double").alias("q3"),
            )
        )
    return df.agg(F.array(*structs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def iqr_fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Add ``lower = q1 − k·IQR`` and ``upper = q3 + k·IQR`` to a quartile table."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumn("lower", F.col("q1") - k * iqr).withColumn("upper", F.col("q3") + k * iqr)


def _outside(c: str, lower: float, upper: float) -> Column:
    return (F.col(c) < F.lit(lower)) | (F.col(c) > F.lit(upper))


def collect_fences(fences: DataFrame) -> dict[str, tuple[float, float]]:
    """Fences to the driver: one (lower, upper) pair per column."""
    return {r["column"]: (r["lower"], r["upper"]) for r in fences.select("column", "lower", "upper").collect()}


def outlier_values(df: DataFrame, fences: dict[str, tuple[float, float]]) -> DataFrame:
    """``(column, value, n)`` for values strictly outside their column's fences.

    One scan; each row contributes only its outlying values, which are then
    counted with a partial/final aggregate. Nothing is removed from ``df``.
    """
    structs = [
        F.when(
            _outside(c, lo, hi),
            F.struct(F.lit(c).alias("column"), F.col(c).cast("int").alias("value")),
        )
        for c, (lo, hi) in fences.items()
        if lo is not None and hi is not None
    ]
    if not structs:
        return df.sparkSession.createDataFrame([], "column string, value int, n long")
    hits = df.select(F.explode(F.array(*structs)).alias("s")).where(F.col("s").isNotNull()).select("s.*")
    return hits.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def outlier_counts(df: DataFrame, fences: dict[str, tuple[float, float]]) -> DataFrame:
    """``(column, outliers, rows)`` for every fenced column, zero counts included."""
    structs = []
    for c, (lo, hi) in fences.items():
        hit = F.count_if(_outside(c, lo, hi)) if lo is not None and hi is not None else F.lit(0)
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                hit.cast("long").alias("outliers"),
                F.count(F.lit(1)).cast("long").alias("rows"),
            )
        )
    return df.agg(F.array(*structs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def approx_cardinality(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values per column and the implied one-hot width.

    ``approx_width = 3 + Σ(approx_distinct − 1)``: three numeric features
    followed by one indicator block per column with its last category
    dropped. The count is exact: values are first grouped per (column,
    value) with a map-side partial aggregate, so the shuffle carries at most
    one row per distinct value and task; a HyperLogLog sketch at the accuracy
    this sizing needs costs more per partition than that grouping.
    """
    from pyspark.sql import Window

    distinct = (
        value_counts(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column")
        .agg(F.count(F.lit(1)).cast("long").alias("approx_distinct"))
    )
    present = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    per_col = present.join(distinct, "column", "left").select(
        "column", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct")
    )
    width = F.lit(3) + F.sum(F.greatest(F.col("approx_distinct") - 1, F.lit(0))).over(
        Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return per_col.withColumn("approx_width", width.cast("long"))


def heavy_hitters(df: DataFrame, cols: Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Values held by at least ``min_share`` of the rows of their column.

    Counts come from a partial/final aggregate over (column, value), so they
    are exact; the threshold compares with the column's row count, the sum
    of its value counts (a window over one column's categories).
    """
    from pyspark.sql import Window

    counts = value_counts(df, cols)
    total = F.sum("n").over(Window.partitionBy("column"))
    return (
        counts.withColumn("total", total)
        .where(F.col("value").isNotNull() & (F.col("n") >= F.lit(min_share) * F.col("total")))
        .select("column", "value", F.col("n").alias("approx_n"))
    )
