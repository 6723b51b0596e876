"""Feature layout, normalised features and F-test selection for the flight model.

Everything here is fitted on one table (normally the modelling table): the
category numbering and layout, the encoder, the per-position F-test scores
and the three selections. :class:`FeatureSpace` holds the fitted pieces so
that every model run reuses them instead of refitting.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import encoding, selection
from tarmac.plans.flight_schema import CATEGORICAL_COLUMNS, LABEL, NUMERIC_FEATURES
from tarmac.plans.modelling_table import MODELLING_TABLE_SQL

ALPHA = 0.05


def category_index(table: DataFrame) -> DataFrame:
    """Categories of each text column numbered by frequency."""
    return encoding.category_index(table, CATEGORICAL_COLUMNS)


def feature_layout(table: DataFrame) -> DataFrame:
    """Name of every vector position: numerics, then indicator blocks."""
    return encoding.feature_layout(category_index(table), NUMERIC_FEATURES, CATEGORICAL_COLUMNS)


def fit_layout(table: DataFrame) -> encoding.FittedLayout:
    return encoding.fit_layout(category_index(table), NUMERIC_FEATURES, CATEGORICAL_COLUMNS)


def normalized_numeric_features(table: DataFrame, layout: encoding.FittedLayout) -> DataFrame:
    """Per row: ArrDelay, the three L1-normalised numerics, active indicators and the L1 of the result."""
    l1, nz = F.col("__l1"), F.col("__nz")

    def norm(c: str):
        return F.when(l1 > 0, F.col(c) / l1).otherwise(F.lit(0.0))

    # Norm and indicator count get their own projection, computed once per row.
    base = table.select(
        LABEL,
        *layout.numeric,
        encoding.l1_norm(layout).alias("__l1"),
        encoding.active_indicators(layout).alias("__nz"),
    )
    return base.select(
        F.col(LABEL),
        norm("DepDelay").alias("norm_dep_delay"),
        norm("TaxiOut").alias("norm_taxi_out"),
        norm("Distance").alias("norm_distance"),
        nz.cast("int").alias("nz_onehot"),
        F.when(l1 > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("l1"),
    )


def position_stats(table: DataFrame, layout: encoding.FittedLayout, layout_df: DataFrame) -> DataFrame:
    """``(position, sx, sxx, sxy)`` of the normalised vectors against the label.

    Each row emits its non-zero entries (three numerics and at most one
    indicator per text column), which a partial/final aggregate sums per
    (column, value); the few summed rows are then matched to positions.
    """
    l1 = F.col("__l1")
    y = F.col(LABEL).cast("double")
    entries = [
        F.struct(F.lit(c).alias("column"), F.lit(None).cast("string").alias("value"), (F.col(c) / l1).alias("x"))
        for c in layout.numeric
    ]
    for c, last in layout.last_categories().items():
        if last is not None:
            entries.append(
                F.when(
                    F.col(c) != F.lit(last),
                    F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), (F.lit(1.0) / l1).alias("x")),
                )
            )
    # The norm gets its own projection so each row computes it once.
    normed = table.withColumn("__l1", encoding.l1_norm(layout)).where(l1 > 0)
    exploded = (
        normed.select(F.explode(F.array(*entries)).alias("e"), y.alias("y"))
        .where(F.col("e").isNotNull())
        .select("e.column", "e.value", "e.x", "y")
    )
    sums = exploded.groupBy("column", "value").agg(
        F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy")
    )
    joined = layout_df.join(
        sums, (layout_df["column"] == sums["column"]) & layout_df["value"].eqNullSafe(sums["value"]), "left"
    )
    return joined.select(
        layout_df["position"],
        F.coalesce(sums["sx"], F.lit(0.0)).alias("sx"),
        F.coalesce(sums["sxx"], F.lit(0.0)).alias("sxx"),
        F.coalesce(sums["sxy"], F.lit(0.0)).alias("sxy"),
    )


def f_regression_scores(table: DataFrame, layout: encoding.FittedLayout, layout_df: DataFrame) -> DataFrame:
    """``(position, r, f, p_value)`` of every position against ArrDelay over all rows."""
    y = F.col(LABEL).cast("double")
    g = table.agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")).collect()[0]
    n = int(g["n"])
    return selection.f_regression(position_stats(table, layout, layout_df), n, g["sy"] or 0.0, g["syy"] or 0.0)


@dataclass
class FeatureSpace:
    """Fitted layout, scores and selections of one training table; the encoder is built on first use."""

    layout: encoding.FittedLayout
    layout_df: DataFrame
    scores: DataFrame
    selected: DataFrame
    selections: dict[str, list[int]] = field(default_factory=dict)
    _encoder: PipelineModel | None = None

    @property
    def width(self) -> int:
        return self.layout.width

    @property
    def encoder(self) -> PipelineModel:
        if self._encoder is None:
            self._encoder = encoding.encoder_model(self.layout)
        return self._encoder


def fit_feature_space(table: DataFrame, alpha: float = ALPHA) -> FeatureSpace:
    """Fit layout, encoder, F-test scores and the three selections on ``table``.

    The scores and selections are cached: they are read by every run and
    are sized by the vector width.
    """
    index = category_index(table).cache()
    layout = encoding.fit_layout(index, NUMERIC_FEATURES, CATEGORICAL_COLUMNS)
    layout_df = encoding.feature_layout(index, NUMERIC_FEATURES, CATEGORICAL_COLUMNS).cache()
    scores = f_regression_scores(table, layout, layout_df).cache()
    selected = selection.select_positions(scores, layout.width, alpha).cache()
    chosen: dict[str, list[int]] = {m: [] for m in selection.MODES}
    for r in selected.collect():
        chosen[r["mode"]].append(int(r["position"]))
    chosen = {m: sorted(v) for m, v in chosen.items()}
    return FeatureSpace(layout, layout_df, scores, selected, chosen)


def selected_feature_names(space: FeatureSpace) -> DataFrame:
    """Kept positions named by source column and category, with their p-values."""
    return space.selected.join(space.layout_df, "position").join(
        space.scores.select("position", "p_value"), "position"
    ).select("mode", "position", "column", "value", "p_value")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the ``flights`` view, built on the modelling-table
# statement; tests compare the queries above with them.


_CATS = ", ".join(f"('{c}', {i})" for i, c in enumerate(CATEGORICAL_COLUMNS))

CATEGORY_INDEX_SQL = (
    f"WITH m AS ({MODELLING_TABLE_SQL}), counts AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS n FROM m WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in CATEGORICAL_COLUMNS
    )
    + ")\nSELECT \"column\", value, row_number() OVER (PARTITION BY \"column\" ORDER BY n DESC, value) - 1 AS idx, n FROM counts"
)

FEATURE_LAYOUT_SQL = f"""
WITH idx AS ({CATEGORY_INDEX_SQL}),
sizes AS (SELECT "column", count(*) AS k FROM idx GROUP BY "column"),
ord AS (SELECT * FROM (VALUES {_CATS}) t("column", o)),
offs AS (SELECT s."column", s.k, 3 + coalesce(sum(s.k - 1) OVER (ORDER BY o.o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
         FROM sizes s JOIN ord o USING ("column"))
SELECT 0 AS position, 'DepDelay' AS "column", NULL::VARCHAR AS value
UNION ALL SELECT 1, 'TaxiOut', NULL UNION ALL SELECT 2, 'Distance', NULL
UNION ALL SELECT CAST(offs.off + idx.idx AS INTEGER), idx."column", idx.value FROM idx JOIN offs USING ("column") WHERE idx.idx < offs.k - 1
"""

NORMALIZED_NUMERIC_FEATURES_SQL = (
    f"WITH m AS ({MODELLING_TABLE_SQL}), idx AS ({CATEGORY_INDEX_SQL}),\n"
    "lasts AS (SELECT \"column\", arg_max(value, idx) AS last FROM idx GROUP BY \"column\"),\n"
    "r AS (SELECT m.*, "
    + " + ".join(
        f"(CASE WHEN {c} <> (SELECT last FROM lasts WHERE \"column\" = '{c}') THEN 1 ELSE 0 END)"
        for c in CATEGORICAL_COLUMNS
    )
    + " AS nz FROM m),\n"
    "n AS (SELECT *, abs(DepDelay) + abs(TaxiOut) + abs(Distance) + nz AS l1 FROM r)\n"
    "SELECT ArrDelay, CASE WHEN l1 > 0 THEN DepDelay / l1 ELSE 0.0 END AS norm_dep_delay, "
    "CASE WHEN l1 > 0 THEN TaxiOut / l1 ELSE 0.0 END AS norm_taxi_out, "
    "CASE WHEN l1 > 0 THEN Distance / l1 ELSE 0.0 END AS norm_distance, CAST(nz AS INTEGER) AS nz_onehot, "
    "CAST(CASE WHEN l1 > 0 THEN 1 ELSE 0 END AS DOUBLE) AS l1 FROM n"
)
