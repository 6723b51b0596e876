"""Shared beginnings of conversations as a prefix tree, with totals over subtrees.

Every distinct sequence of first turns is a node. Totals over subtrees are
rolled up by centroid decomposition: a component is split at a node whose
removal leaves no part with more than half of its weight, the total below that
node is added to every node on the path from it to the component's top, and the
parts are treated alike. The number of levels grows with the logarithm of the
tree's size, however long its conversations are or how many begin alike.
Components too large for one task are split with joins; the others are finished
inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

ROOT = b"\0" * 16


def _name_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the turns of each conversation to 128-bit names of its prefixes."""
    name = ROOT
    for batch in batches:
        parents, nodes = [], []
        for depth, role, text in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
            if depth == 1:
                name = ROOT
            parents.append(name)
            name = blake2b(name + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest()
            nodes.append(name)
        sizes = pa.array([len(t) for t in batch.column(3).to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), batch.column(4), sizes, pa.array(parents, pa.binary()), pa.array(nodes, pa.binary())],
            ["conv_id", "depth", "left", "bytes", "parent", "node"],
        )


def conversation_prefixes(turns: DataFrame, conversations: DataFrame, order: list[Column]) -> DataFrame:
    """One row per conversation and prefix: ``conv_id, depth, left, bytes, parent, node``.

    ``left`` counts the turns that follow, ``bytes`` is the length of the
    prefix's last text. The empty prefix of every row of ``conversations``
    (``conv_id``) comes first; it has depth 0 and no parent. A conversation's
    turns are read in ``order``, one at a time, so its length is no matter for memory.
    """
    whole = Window.partitionBy("conv_id")
    part = lambda c: F.coalesce(F.col(c).cast("string").cast("binary"), F.lit(b"")).alias(c)
    rows = turns.withColumns({"depth": F.row_number().over(whole.orderBy(*order)).cast("long"), "n": F.count("*").over(whole)})
    rows = rows.select("conv_id", "depth", part("role"), part("text"), (F.col("n") - F.col("depth")).alias("left")).sortWithinPartitions("conv_id", "depth")
    kind = "conv_id long, depth long, left long, bytes long, parent binary, node binary"
    lengths = turns.groupBy("conv_id").count().withColumnRenamed("conv_id", "counted")
    none = F.lit(0).cast("long")
    roots = conversations.select("conv_id").distinct().join(lengths, F.col("conv_id").eqNullSafe(F.col("counted")), "left").select(
        "conv_id", none.alias("depth"), F.coalesce("count", none).alias("left"), none.alias("bytes"), F.lit(None).cast("binary").alias("parent"), F.lit(ROOT).alias("node")
    )
    return roots.union(rows.mapInArrow(_name_prefixes, kind))


def subtree_sums(parent: list[int], values: list[list[int]]) -> list[list[int]]:
    """Sum each of ``values`` over the subtrees of a forest by centroid decomposition.

    ``parent`` gives every node's parent by place, -1 at a top; parents stand before their children.
    """
    out = [[0] * len(parent) for _ in values]
    part, size = [-1] * len(parent), [0] * len(parent)  # the part each node is in, named by its top node
    pieces: dict[int, list[int]] = {}
    for v, p in enumerate(parent):
        part[v] = v if p < 0 else part[p]
        pieces.setdefault(part[v], []).append(v)
    waiting = list(pieces.items())
    while waiting:
        name, nodes = waiting.pop()
        for v in nodes:
            size[v] = 1
        for v in reversed(nodes[1:]):
            size[parent[v]] += size[v]
        middle = min((v for v in nodes if 2 * size[v] >= len(nodes)), key=lambda v: (size[v], -v))
        split: dict[int, list[int]] = {}
        for v in nodes:
            if v == middle:
                part[v] = -2 - middle
            elif parent[v] == middle:
                part[v] = v
            elif v != nodes[0] and part[parent[v]] != name:
                part[v] = part[parent[v]]
            split.setdefault(part[v], []).append(v)
        below = [v for k, group in split.items() if k != name or name == middle for v in group]
        for total, value in zip(out, values):
            added, v = sum(value[v] for v in below), middle
            while v >= 0 and (v == middle or part[v] == name):
                total[v] += added
                v = parent[v]
        del split[part[middle]]
        waiting += split.items()
    return out


def _finish_parts(columns: int):
    """Subtree sums inside components, for partitions sorted by component and depth."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(rows: list[tuple]) -> pa.RecordBatch:
            place = {r[2]: k for k, r in enumerate(rows)}
            parent = [-1 if r[2] == r[0] else place[r[3]] for r in rows]
            sums = subtree_sums(parent, [[r[4 + k] for r in rows] for k in range(columns)])
            names = ["node", *(f"sum{k}" for k in range(columns))]
            return pa.RecordBatch.from_arrays([pa.array([r[2] for r in rows], pa.binary()), *(pa.array(s, pa.int64()) for s in sums)], names)

        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(held) >= 5000 and held[-1][0] != row[0]:
                    yield finish(held)
                    held = []
                held.append(row)
        if held:
            yield finish(held)

    return run


def roll_up(nodes: DataFrame, prefixes: DataFrame, values: list[str], part_size: int = 20_000) -> DataFrame:
    """``node`` and the sum of each of ``values`` over the node's subtree.

    ``nodes`` has ``node, parent, depth, conv_id`` (any conversation through the
    node) and ``weight``, the prefix rows at or below the node. Components of
    more than ``part_size`` nodes are split at a centroid by that weight.
    """
    sums = [f"sum{k}" for k in range(len(values))]
    own = [F.col(v).cast("long").alias(s) for v, s in zip(values, sums)]
    live = nodes.select(F.lit(ROOT).alias("part"), "depth", "node", "parent", *own, "conv_id", "weight")
    path = prefixes.select(F.col("conv_id").alias("on"), F.col("depth").alias("at"), F.col("node").alias("step"), F.col("parent").alias("above"))
    done, added = [], []
    while True:
        sizes = live.groupBy("part").agg(F.count("*").alias("n"), F.max("weight").alias("all"), F.min("depth").alias("top"))
        large = stored(sizes.where(F.col("n") > part_size), "large-components")
        if large.isEmpty():
            done.append(live)
            break
        done.append(live.join(large, "part", "left_anti"))
        half = live.join(large, "part").where(F.col("weight") * 2 >= F.col("all"))
        lowest = F.min_by(F.struct("node", "conv_id", "depth", "weight", "top"), F.struct("weight", -F.col("depth"), "node"))
        cuts = half.groupBy("part").agg(lowest.alias("c")).select(
            "part", F.col("c.node").alias("cut"), F.col("c.conv_id").alias("cut_conv"), F.col("c.depth").alias("cut_depth"), F.col("c.weight").alias("cut_weight"), F.col("c.top").alias("top")
        )
        cuts = stored(cuts, "centroids")
        on_path = F.col("conv_id").eqNullSafe(F.col("on")) & (F.col("at") == F.col("cut_depth") + 1)
        below = F.coalesce(F.col("above") == F.col("cut"), F.lit(False))
        moved = live.join(cuts, "part").join(path, on_path & (F.col("depth") > F.col("cut_depth")), "left").withColumn("below", below)
        moved = stored(moved.withColumn("part", F.when(F.col("below"), F.col("step")).otherwise(F.col("part"))).drop("on", "at", "step", "above"), "split-components")
        totals = moved.where(F.col("below") | (F.col("node") == F.col("cut"))).groupBy("cut").agg(*[F.sum(s).alias(s) for s in sums])
        upward = F.col("cut_conv").eqNullSafe(F.col("on")) & F.col("at").between(F.col("top"), F.col("cut_depth"))
        lifted = stored(cuts.select("cut", "cut_conv", "cut_depth", "cut_weight", "top").join(totals, "cut").join(path, upward).select(F.col("step").alias("node"), "cut_weight", *sums), "lifted-totals")
        added.append(lifted.select("node", *sums))
        lighter = lifted.select("node", F.col("cut_weight").alias("less"))
        live = moved.where(F.col("node") != F.col("cut")).join(lighter, "node", "left")
        live = stored(live.select("part", "depth", "node", "parent", *sums, "conv_id", (F.col("weight") - F.coalesce("less", F.lit(0))).alias("weight")), "components")
    rest = reduce(DataFrame.union, done).select("part", "depth", "node", "parent", *sums)
    inside = rest.repartition("part").sortWithinPartitions("part", "depth").mapInArrow(_finish_parts(len(sums)), "node binary, " + ", ".join(f"{s} long" for s in sums))
    total = reduce(DataFrame.union, [inside, *added])
    return total.groupBy("node").agg(*[F.sum(s).alias(v) for s, v in zip(sums, values)])


def prefix_tree(prefixes: DataFrame, part_size: int = 20_000) -> DataFrame:
    """One row per node of the tree of all ``prefixes``.

    ``node`` and ``parent`` are its names; ``conv_id`` is the smallest
    conversation that begins so, with ``depth`` unique to the node, and
    ``parent_conv_id`` that of its parent. ``n_convs`` conversations begin so,
    ``n_children`` continuations follow, ``n_leaves`` of the subtree's nodes
    have none. ``saved_bytes`` is what storing each node's last text once saves
    in the subtree. No conversations give no rows.
    """
    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("bytes").alias("bytes"),
        F.count("*").alias("n_convs"), F.sum(F.col("left") + 1).alias("weight"),
    )
    nodes = stored(nodes, "prefix-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(
        nodes.join(children, "node", "left").withColumns(
            {"n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.col("n_children").isNull().cast("long"), "saved_bytes": (F.col("n_convs") - 1) * F.col("bytes")}
        ),
        "prefix-nodes",
    )
    sums = roll_up(nodes, prefixes, ["n_leaves", "saved_bytes"], part_size)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop("n_leaves", "saved_bytes", "bytes", "weight").join(sums, "node").join(above, "parent", "left")
