"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Component of every node that occurs in ``links`` (columns ``a``, ``b``, any order, repeats allowed).

    Returns ``node, root`` with the smallest node of the component as ``root``
    (a root is also listed, as its own). Each round first hangs the larger
    neighbours of every node on the smallest one, then does the same for the
    smaller neighbours; the number of rounds grows with the logarithm of the
    longest chain. Every round is one shuffle per half and is written to the
    shared checkpoint folder. No links give an empty table.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links"
    )
    before = None
    for _ in range(most_rounds):
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(low.where("low < a").select("a", "low")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")
        )
        edges = stored(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1000003)).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        before = now
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")
