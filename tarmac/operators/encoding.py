"""Categorical encoding into sparse, row-normalised feature vectors.

Layout: the numeric features first, then one indicator block per categorical
column. A column with k categories, numbered by frequency (most frequent
first, ties by value), gets k − 1 positions; its last category, and any
category not seen when fitting, sets no indicator. Each row's vector is then
divided by the sum of its absolute values (L1); a zero vector stays zero.

The numbering is a distributed group-by whose result is sized by the number
of categories. The fitted encoder is a :class:`pyspark.ml.PipelineModel`
(string indexer → clamp of unseen indices → one-hot encoder → assembler →
normaliser) that can be saved and reused, e.g. by a streaming job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    Normalizer,
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.profiling import value_counts

#: The encoder's vector before its division by the row's sum.
PLAIN_FEATURES = "__features"


def category_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value, idx, n)``: categories numbered by count desc, value asc, from 0.

    Nulls are not categories. The window sorts one column's categories, so a
    task holds as many rows as that column has categories.
    """
    counts = value_counts(df, cols).where(F.col("value").isNotNull())
    order = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select(
        "column",
        "value",
        (F.row_number().over(order) - 1).cast("long").alias("idx"),
        F.col("n").cast("long").alias("n"),
    )


def _column_order(cols: Sequence[str]) -> Column:
    expr = None
    for i, c in enumerate(cols):
        expr = F.when(F.col("column") == c, F.lit(i)) if expr is None else expr.when(F.col("column") == c, F.lit(i))
    return expr


def feature_layout(index: DataFrame, numeric: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``(position, column, value)`` for every position of the assembled vector.

    Numeric features take positions 0…len(numeric) − 1 with a null value; then
    each categorical column in ``cols`` order contributes its categories with
    ``idx < k − 1``. Block offsets come from a per-column count (one row per
    column) and a running sum over those few rows.
    """
    spark = index.sparkSession
    sizes = index.groupBy("column").agg(F.count(F.lit(1)).alias("k")).withColumn("ord", _column_order(cols))
    running = Window.orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(
        "offset", F.coalesce(F.sum(F.col("k") - 1).over(running), F.lit(0)) + F.lit(len(numeric))
    )
    blocks = index.join(F.broadcast(offsets), "column").where(F.col("idx") < F.col("k") - 1)
    cat_positions = blocks.select(
        (F.col("offset") + F.col("idx")).cast("int").alias("position"), "column", "value"
    )
    num_positions = spark.createDataFrame(
        [(i, c, None) for i, c in enumerate(numeric)], "position int, column string, value string"
    )
    return num_positions.unionByName(cat_positions)


@dataclass
class FittedLayout:
    """Categories per column in index order; the last one of each sets no indicator."""

    numeric: list[str]
    columns: list[str]
    labels: list[list[str]]

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(max(len(l) - 1, 0) for l in self.labels)

    def last_categories(self) -> dict[str, str | None]:
        return {c: (l[-1] if l else None) for c, l in zip(self.columns, self.labels)}


def fit_layout(index: DataFrame, numeric: Sequence[str], cols: Sequence[str]) -> FittedLayout:
    """Bring the category numbering to the driver (sized by categories)."""
    rows = index.select("column", "value", "idx").collect()
    per_col: dict[str, list[tuple[int, str]]] = {c: [] for c in cols}
    for r in rows:
        per_col[r["column"]].append((r["idx"], r["value"]))
    labels = [[v for _, v in sorted(per_col[c])] for c in cols]
    return FittedLayout(list(numeric), list(cols), labels)


def string_indexer(labels: list[list[str]], input_cols: Sequence[str], output_cols: Sequence[str]) -> StringIndexerModel:
    """A fitted multi-column string indexer for the given label lists (``handleInvalid='keep'``)."""
    return StringIndexerModel.from_arrays_of_labels(
        [l if l else ["__empty__"] for l in labels],
        inputCols=list(input_cols),
        outputCols=list(output_cols),
        handleInvalid="keep",
    )


def encoder_model(layout: FittedLayout, output_col: str = "normFeatures", normalize: bool = True) -> PipelineModel:
    """The fitted encoder for ``layout`` as a pipeline model.

    Unseen categories get index k from the indexer and are clamped to k − 1,
    the dropped last category, so they set no indicator and never fail.
    ``normalize=False`` skips the row-wise L1 scaling and outputs the
    assembled vector as it is.
    """
    spark_cols = layout.columns
    idx_cols = [f"{c}__idx" for c in spark_cols]
    pos_cols = [f"{c}__pos" for c in spark_cols]
    vec_cols = [f"{c}__vec" for c in spark_cols]
    indexer = string_indexer(layout.labels, spark_cols, idx_cols)
    clamps = ", ".join(
        f"CAST(least(`{i}`, {float(max(len(l), 1) - 1)}) AS DOUBLE) AS `{p}`"
        for i, p, l in zip(idx_cols, pos_cols, layout.labels)
    )
    clamp = SQLTransformer(statement=f"SELECT *, {clamps} FROM __THIS__")
    # Sizes are fixed by the layout: fit the one-hot encoder on a single row
    # holding every column's largest index.
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    top = spark.createDataFrame(
        [tuple(float(max(len(l), 1) - 1) for l in layout.labels)], ", ".join(f"`{p}` double" for p in pos_cols)
    )
    onehot = OneHotEncoder(inputCols=pos_cols, outputCols=vec_cols, dropLast=True).fit(top)
    if not normalize:
        assembler = VectorAssembler(inputCols=list(layout.numeric) + vec_cols, outputCol=output_col)
        return PipelineModel(stages=[indexer, clamp, onehot, assembler])
    assembler = VectorAssembler(inputCols=list(layout.numeric) + vec_cols, outputCol=PLAIN_FEATURES)
    normalizer = Normalizer(inputCol=PLAIN_FEATURES, outputCol=output_col, p=1.0)
    return PipelineModel(stages=[indexer, clamp, onehot, assembler, normalizer])


def encode(df: DataFrame, model: PipelineModel, keep: Sequence[str], output_col: str = "normFeatures") -> DataFrame:
    """Apply a fitted encoder and keep ``keep`` plus the vector column."""
    return model.transform(df).select(*keep, output_col)


# ---------------------------------------------------------------- vector-free row statistics
# Over the table the layout was fitted on every category is known, so a row's
# indicators are simply "its value is not the column's last category". These
# expressions give the vector's entries without building vectors.


def active_indicators(layout: FittedLayout) -> Column:
    """Number of indicator entries set in a row of the fitted table."""
    total = F.lit(0)
    for c, last in layout.last_categories().items():
        if last is not None:
            total = total + F.when(F.col(c) != F.lit(last), 1).otherwise(0)
    return total


def l1_norm(layout: FittedLayout) -> Column:
    """Row L1 norm of the assembled (unnormalised) vector of a fitted-table row."""
    total = F.lit(0.0)
    for c in layout.numeric:
        total = total + F.abs(F.col(c).cast("double"))
    return total + active_indicators(layout).cast("double")


def sparse_entries(df: DataFrame, layout: FittedLayout, keep: Sequence[str]) -> DataFrame:
    """Non-zero entries of each row's normalised vector as ``(*keep, position, value)`` rows.

    Category positions come from the fitted string indexer (categories not
    in the layout, and each column's last category, set nothing), so no
    vector is built and nothing is shuffled; every row yields at most
    ``len(numeric) + len(columns)`` entries.
    """
    idx_cols = [f"{c}__idx" for c in layout.columns]
    indexer = string_indexer(layout.labels, layout.columns, idx_cols)
    indexed = indexer.transform(df)
    offset = len(layout.numeric)
    cat_pos = []
    for c, labels in zip(idx_cols, layout.labels):
        k = len(labels)
        cat_pos.append(F.when(F.col(c) < F.lit(float(k - 1)), (F.col(c) + F.lit(offset)).cast("int")))
        offset += max(k - 1, 0)
    l1 = F.lit(0.0)
    for c in layout.numeric:
        l1 = l1 + F.abs(F.col(c).cast("double"))
    for p in cat_pos:
        l1 = l1 + F.when(p.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    with_norm = indexed.select(*keep, *layout.numeric, *[p.alias(f"__p{i}") for i, p in enumerate(cat_pos)], l1.alias("__l1"))
    entries = [
        F.struct(F.lit(i).alias("position"), (F.col(c).cast("double") / F.col("__l1")).alias("value"))
        for i, c in enumerate(layout.numeric)
    ] + [
        F.when(F.col(f"__p{i}").isNotNull(), F.struct(F.col(f"__p{i}").alias("position"), (F.lit(1.0) / F.col("__l1")).alias("value")))
        for i in range(len(cat_pos))
    ]
    exploded = with_norm.where(F.col("__l1") > 0).select(*keep, F.explode(F.array(*entries)).alias("e"))
    return exploded.where(F.col("e").isNotNull() & (F.col("e.value") != 0)).select(
        *keep, F.col("e.position").cast("int").alias("position"), F.col("e.value").alias("value")
    )
