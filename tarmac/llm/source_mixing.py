"""Mix sources to target weights by repeating documents.

Every source gets a mean repetition rate: its target share of the output over
its share of the input. How often a document occurs is a Poisson draw with that
mean, found by inverting the distribution at a number hashed from the document's
id and a seed. Runs are repeatable on any cluster, documents are drawn
independently, and no source ever passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import read_table, stored

#: Larger means are drawn as a sum, since exp(-mean) must stay above zero.
_LARGEST_MEAN = 256.0


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``source, size``: characters of each source; a missing source is one of its own."""
    size = F.greatest(F.coalesce(F.char_length(F.col(text_col).cast("string")), F.lit(0)), F.lit(1))
    return docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.sum(size.cast("double")).alias("size"))


def tempered_weights(sizes: DataFrame, power: float = 0.7) -> DataFrame:
    """``source, weight`` with weights as a power of the sizes, which lifts small sources."""
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, growth: float = 1.0) -> DataFrame:
    """``source, rate``: mean copies per document that turn ``sizes`` into shares like ``weights``.

    The output is ``growth`` times as long as the input. A source without a
    weight, or with one below zero, has weight 0 and gives no documents.
    """
    wanted = weights.groupBy(F.col("source").alias("named")).agg(F.sum(F.greatest(F.col("weight").cast("double"), F.lit(0.0))).alias("weight"))
    both = sizes.join(wanted, F.col("source").eqNullSafe(F.col("named")), "left").select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    size, weight = both.agg(F.sum("size"), F.sum("weight")).first()
    scale = growth * (size or 0.0) / weight if weight else 0.0
    return both.select("source", (F.col("weight") * scale / F.col("size")).alias("rate"))


def _poisson_table(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... events, as far as doubles can tell them from 1."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["upto"], F.array(F.element_at(state["upto"], -1) + p)).alias("upto"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["upto"])


def replicate(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    copy_col: str | None = None,
) -> DataFrame:
    """Repeat every document as often as its source's rate asks, and shuffle all copies.

    Keeps the columns of ``docs``; ``copy_col`` names a column for the number
    of the copy, from 1, and replaces one of that name. Rows with equal ids
    and source are repeated equally often, rows without an id are drawn one by
    one; a source without a rate gives none.
    """
    parts = F.greatest(F.ceil(F.col("rate") / _LARGEST_MEAN), F.lit(1)).cast("int")
    rates = stored(rates.select(F.col("source").alias("named"), parts.alias("parts"), _poisson_table(F.col("rate") / parts).alias("upto")), "rates")
    columns = [c for c in docs.columns if c != copy_col]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(id_col).alias("key"), F.col(source_col).cast("string").alias("from"), F.lit(None).cast("long").alias("number"))
    unnamed = rows.where("key is null")
    if not unnamed.isEmpty():  # written once, so that their numbers stay when a task is repeated
        numbered = stored(unnamed.withColumn("number", F.monotonically_increasing_id()), "documents-without-id")
        rows = rows.where("key is not null").union(numbered)
    draw = lambda part: F.shiftrightunsigned(F.xxhash64("key", "from", "number", F.lit(seed), part), 11) * F.lit(2.0**-53)
    count = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + F.size(F.filter("upto", lambda p: p <= draw(part))))
    copies = (
        rows.join(rates, F.col("from").eqNullSafe(F.col("named")))
        .select("doc", "key", "number", count.alias("n"))
        .where("n > 0")
        .select("doc", "key", "number", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
        .withColumn("place", F.xxhash64("key", "number", "copy", F.lit(~seed)))
        .repartition("place")
        .sortWithinPartitions(F.xxhash64("place"))
    )
    return copies.select("doc.*", *([F.col("copy").alias(copy_col)] if copy_col else []))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents``, repeated so that sources weigh as the 0.7th power of their size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, copy_col="copy_number")


def mix_sources(docs: DataFrame, power: float = 0.7, seed: int = 0, copy_col: str | None = None) -> DataFrame:
    """Replicate documents to tempered weights of their sources, at the length of the input."""
    sizes = stored(source_sizes(docs), "source-sizes")
    return replicate(docs, repetition_rates(sizes, tempered_weights(sizes, power)), seed, copy_col=copy_col)
