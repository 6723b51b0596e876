"""Regression trees over wide, sparse feature vectors.

Every level of all trees, those of a cross-validation included, takes one pass
over the rows: each task sums weight and label per tree node and feature bin,
touching only a row's non-zero entries, and each node's best split is chosen
from these sums by a grouped step of its own. What a pass costs therefore follows the non-zero
entries, not the width of the vector. The driver sees one row per node.

Splits follow the settings of ``pyspark.ml``'s tree regressors: variance
impurity, depth 5, 32 bins a feature with thresholds from about 10,000 rows,
and for forests bootstrap samples and a third of the features at each node. The
result is a ``pyspark.ml`` model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.ml.regression import DecisionTreeRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_DEPTH, MAX_BINS, SAMPLED = 5, 32, 10_000
#: Rows stored together, and at most held by one task.
BLOCK_ROWS, TASK_ROWS = 1 << 17, 4_000_000
#: Rows that are led through all trees at once.
STEP_ROWS = 1 << 11
#: A row drawn with replacement occurs at least 1, 2, … times when its random 64 bits reach these bounds.
TIMES = np.array([int(p * 2**64) for p in np.cumsum([np.exp(-1) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040)])], np.uint64)

NODE = "tree int, node int, feature int, cut int, stats array<double>"


@dataclass
class Bins:
    """Bins of all features, numbered through: feature ``f`` has those from ``first[f]``; absent entries fall into ``zero[f]``."""

    thresholds: np.ndarray
    owner: np.ndarray
    width: int

    def __post_init__(self):
        self.keys = self._key(self.owner, self.thresholds)
        self.first = np.searchsorted(self.owner, np.arange(self.width)) + np.arange(self.width)
        self.zero = self.of(np.arange(self.width), np.zeros(self.width))
        self.size = len(self.owner) + self.width

    @staticmethod
    def _key(feature, value):
        # Complex numbers are ordered by real, then imaginary part.
        key = np.empty(len(feature), complex)
        key.real, key.imag = feature, value
        return key

    def feature(self) -> np.ndarray:
        """The feature of every bin."""
        return np.repeat(np.arange(self.width), np.diff(np.append(self.first, self.size)))

    def of(self, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, self._key(feature, value)) + feature


def _thresholds(values: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` midpoints between the ascending distinct ``values`` that part the rows most evenly."""
    middles = (values[:-1] + values[1:]) / 2
    if len(middles) <= most:
        return middles
    stride = counts.sum() / (most + 1)
    reached, wanted, found = np.cumsum(counts), stride, []
    for i, middle in enumerate(middles):
        if abs(reached[i] - wanted) < abs(reached[i + 1] - wanted):
            found.append(middle)
            wanted += stride
    return np.array(found[:most])


def vector_entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of every stored entry of a column of vectors."""
    values = vectors.field("values")
    sizes = np.diff(values.offsets.to_numpy())
    row = np.repeat(np.arange(len(vectors)), sizes)
    feature = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    sparse = vectors.field("type").to_numpy(zero_copy_only=False) == 0
    feature[sparse[row]] = vectors.field("indices").flatten().to_numpy()
    return row, feature, values.flatten().to_numpy()


def find_bins(rows: DataFrame, counts: dict[int, int], width: int, left_out: Sequence[int | None]) -> list[Bins]:
    """Bins of every feature for each fit, from all of its rows or about 10,000 of them.

    A fit leaves out one ``fold``, or none; ``counts`` holds each fold's rows.
    """
    sizes = [sum(n for fold, n in counts.items() if fold != out) for out in left_out]
    share = F.shiftrightunsigned(F.xxhash64("draw", F.lit("bins")), 11) * F.lit(2.0**-53)
    shares = [SAMPLED / n if n > SAMPLED else 1.0 for n in sizes]
    some = rows.withColumn("share", share).where(F.col("share") < max(shares)).select("features", "fold", "share").toArrow().combine_chunks()
    row, feature, value = vector_entries(some["features"].combine_chunks())
    order = np.lexsort((value, feature))
    row, feature, value = row[order], feature[order], value[order]
    found = []
    for out, n, share in zip(left_out, sizes, shares):
        mine = some["share"].to_numpy() < share
        if out is not None:
            mine &= some["fold"].to_numpy() != out
        found.append(_bins(feature[mine[row]], value[mine[row]], int(mine.sum()), min(MAX_BINS, n) - 1, width))
    return found


def _bins(feature: np.ndarray, value: np.ndarray, rows: int, most: int, width: int) -> Bins:
    """Bins from the entries of some ``rows``, ordered by feature and value."""
    ends = np.searchsorted(feature, np.arange(width + 1))
    found = []
    for f in range(width):
        values, counts = np.unique(value[ends[f] : ends[f + 1]], return_counts=True)
        absent = rows - counts.sum()
        if absent:
            values, again = np.unique(np.append(values, 0.0), return_inverse=True)
            counts = np.bincount(again, np.append(counts, absent))
        found.append(_thresholds(values, counts, most))
    return Bins(np.concatenate(found), np.repeat(np.arange(width), [len(t) for t in found]), width)


def _merged(bins: list[Bins]) -> tuple[Bins, list[np.ndarray]]:
    """Bins with the thresholds of all fits, and for each fit its own bin for every one of them and for no entry."""
    if len(bins) == 1:
        return bins[0], [np.arange(bins[0].size + 1, dtype=np.int32)]
    keys = np.unique(np.concatenate([b.keys for b in bins]))
    every = Bins(keys.imag.copy(), keys.real.astype(np.int64), bins[0].width)
    feature = every.feature()
    # A bin reaches up to its threshold; the last one of a feature has none.
    upto = np.full(every.size, np.inf)
    upto[np.arange(len(keys)) + every.owner] = every.thresholds
    return every, [np.append(b.of(feature, upto), b.size).astype(np.int32) for b in bins]


def _blocks(rows: DataFrame, label: str, bins: Bins) -> DataFrame:
    """``rows`` as blocks of plain arrays: the bins of their entries, label, draw and fold."""

    def pack(batches):
        held: list = []
        for batch in batches:
            row, feature, value = vector_entries(batch["features"])
            place = np.arange(len(row)) - np.searchsorted(row, np.arange(batch.num_rows))[row]
            codes = np.full((place.max(initial=0) + 1, batch.num_rows), bins.size, np.int32)
            codes[place, row] = bins.of(feature, value)
            held.append((codes, *(batch[c].to_numpy() for c in (label, "draw", "fold"))))
            if sum(len(h[1]) for h in held) >= BLOCK_ROWS:
                yield block(held)
                held = []
        if held:
            yield block(held)

    def block(held):
        most = max(len(h[0]) for h in held)
        codes = np.concatenate([np.pad(h[0], ((0, most - len(h[0])), (0, 0)), constant_values=bins.size) for h in held], axis=1)
        y, draw, fold = (np.concatenate([h[i] for h in held]) for i in (1, 2, 3))
        return pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "y": [y.tobytes()], "draw": [draw.tobytes()], "fold": [fold.tobytes()]})

    return rows.mapInArrow(pack, "codes binary, y binary, draw binary, fold binary")


def _times_drawn(draw: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often each row occurs in a tree's bootstrap sample; decided by its draw alone."""
    x = draw.view(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    return sum((x >= t).astype(np.int8) for t in TIMES)


def _considered(seed: int, tree: int, node: int, trees: int, width: int) -> np.ndarray:
    """Which features a node may split by."""
    if trees == 1:
        return np.ones(width, bool)
    chosen = np.zeros(width, bool)
    chosen[np.random.default_rng([seed, tree, node]).permutation(width)[: -(-width // 3)]] = True
    return chosen


def _turns(feature: np.ndarray, cut: np.ndarray, bins: Bins) -> tuple[np.ndarray, np.ndarray]:
    """Which way the nodes of some trees, one in each row of ``feature`` and ``cut``, send a row of the table.

    Bit i says whether node i sends it right. Absent entries decide the first
    result, one number a tree; every entry of the row flips the bits that the
    second one holds for its bin and each tree.
    """
    usual, flips = np.zeros(len(feature), np.uint32), np.zeros((bins.size + 1, len(feature)), np.uint32)
    ends = np.append(bins.first, bins.size)
    for tree, i in np.argwhere(feature >= 0).tolist():
        f = feature[tree, i]
        right = np.arange(ends[f], ends[f + 1]) > cut[tree, i]
        absent = bool(bins.zero[f] > cut[tree, i])
        usual[tree] |= np.uint32(absent << i)
        flips[ends[f] : ends[f + 1], tree] ^= (right != absent).astype(np.uint32) << np.uint32(i)
    return usual, flips


def _reached(codes: np.ndarray, usual: np.ndarray, flips: np.ndarray, depth: int) -> np.ndarray:
    """For each tree the node, ``depth`` steps below the root, that each row comes to; node ``i`` has the children ``2 i`` and ``2 i + 1``.

    Below a leaf rows go left, to nodes that no tree has.
    """
    reached = np.ones((len(usual), codes.shape[1]), np.uint8)
    for start in range(0, codes.shape[1] if depth else 0, STEP_ROWS):
        some = codes[:, start : start + STEP_ROWS]
        bits = np.tile(usual, (some.shape[1], 1))
        for place in some:
            bits ^= flips.take(place, axis=0)
        node = np.ones(bits.shape, np.uint32)
        for _ in range(depth):
            node = 2 * node + (bits >> node & 1)
        reached[:, start : start + STEP_ROWS] = node.T
    return reached


def _best_split(sums: np.ndarray, total: np.ndarray, allowed: np.ndarray, bins: Bins):
    """Feature and last bin of the left side of the best split of one node, or None.

    ``sums`` holds weight and label per bin, ``total`` the squared label too.
    """
    if total[2] - total[1] * total[1] / total[0] <= 0:
        return None
    sums = sums.copy()
    sums[:, bins.zero] += total[:2, None] - np.add.reduceat(sums, bins.first, axis=1)
    left = np.cumsum(sums, axis=1)
    feature = bins.feature()
    left -= (left[:, bins.first] - sums[:, bins.first])[:, feature]
    right = total[:2, None] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        # The squared labels of both sides add up to those of the node, so the gain needs none of them.
        gain = (left[1] * left[1] / left[0] + right[1] * right[1] / right[0] - total[1] * total[1] / total[0]) / total[0]
    gain[~allowed[feature] | (left[0] < 1) | (right[0] < 1)] = -np.inf
    best = int(np.argmax(gain))
    return (int(feature[best]), best) if gain[best] > 0 else None


def _unpacked(batches):
    """Codes, label, draw and fold of every block."""
    for batch in batches:
        for parts in zip(*(batch[c] for c in ("codes", "y", "draw", "fold"))):
            codes, y, draw, fold = (np.frombuffer(p.as_buffer(), kind) for p, kind in zip(parts, (np.int32, float, np.int64, np.int32)))
            yield codes.reshape(-1, len(y)), y, draw, fold


def _grow(blocks: DataFrame, shared: Broadcast, trees: int, seed: int) -> list[list[dict]]:
    """Per fit and tree its nodes, each ``(feature, cut, stats)``; a leaf has feature -1.

    ``shared`` holds the fits. Each names the fold it leaves out, its bins, and its bin for each one in ``blocks``.
    """
    every = [(k, tree) for k in range(len(shared.value)) for tree in range(trees)]
    feature, cut = np.full((len(every), 2 << MAX_DEPTH), -1, np.int64), np.zeros((len(every), 2 << MAX_DEPTH), np.int64)
    grown: list[dict] = [{} for _ in every]
    open_nodes = [[1] for _ in every]
    for depth in range(MAX_DEPTH + 1):
        if not any(open_nodes):
            break
        todo, feature_now, cut_now = [list(x) for x in open_nodes], feature.copy(), cut.copy()

        def sums(batches):
            # All fits draw the same samples, each from its own rows.
            held = [(*block, np.stack([_times_drawn(block[2], seed, tree) for tree in range(trees)]) if trees > 1 else None) for block in _unpacked(batches)]
            for k, (left_out, bins, own) in enumerate(shared.value):
                mine, all_trees = [], slice(k * trees, (k + 1) * trees)
                turns = _turns(feature_now[all_trees], cut_now[all_trees], bins)
                for codes, y, _, fold, times in held:
                    rows = slice(None) if left_out is None else np.flatnonzero(fold != left_out)
                    codes = own.take(codes[:, rows])
                    mine.append((codes, y[rows], None if times is None else times[:, rows], _reached(codes, *turns, depth)))
                for tree in range(trees):
                    at = k * trees + tree
                    if todo[at]:
                        yield from tree_sums(mine, at, tree, bins)

        def tree_sums(held, number, tree, bins):
            nodes, cells = todo[number], bins.size + 1
            slot = np.full(2 << MAX_DEPTH, -1)
            slot[nodes] = np.arange(len(nodes))
            # Weight and weighted label of a bin are added in one step, as a complex number.
            hist, totals = np.zeros(len(nodes) * cells if depth < MAX_DEPTH else 0, complex), np.zeros((3, len(nodes)))
            for codes, y, drawn, reached in held:
                at = slot.take(reached[tree])
                times = np.ones(len(y), np.int8) if drawn is None else drawn[tree]
                here = np.flatnonzero((at >= 0) & (times > 0))
                at, w, label = at[here], times[here].astype(float), y[here]
                both = np.empty(len(here), complex)
                both.real, both.imag = w, w * label
                for i, part in enumerate((w, both.imag, both.imag * label)):
                    totals[i] += np.bincount(at, part, len(nodes))
                if depth < MAX_DEPTH:
                    at *= cells
                    for place in codes:
                        np.add.at(hist, place.take(here) + at, both)
            feature_of = bins.feature()
            for i, node in enumerate(nodes):
                mine = hist[i * cells : (i + 1) * cells - 1]
                filled = np.flatnonzero(mine.real * _considered(seed, tree, node, trees, bins.width)[feature_of]) if len(mine) else np.array([], int)
                yield pa.RecordBatch.from_pydict(
                    {
                        "tree": pa.array([number], pa.int32()),
                        "node": pa.array([node], pa.int32()),
                        "total": [totals[:, i].tobytes()],
                        "filled": [filled.astype(np.int32).tobytes()],
                        "sums": [mine[filled].tobytes()],
                    }
                )

        def best(parts: pa.Table) -> pa.Table:
            number, node = parts["tree"][0].as_py(), parts["node"][0].as_py()
            bins, tree = shared.value[number // trees][1], number % trees
            summed, total = np.zeros(bins.size, complex), np.zeros(3)
            for t, filled, part in zip(parts["total"], parts["filled"], parts["sums"]):
                total += np.frombuffer(t.as_buffer(), float)
                summed[np.frombuffer(filled.as_buffer(), np.int32)] += np.frombuffer(part.as_buffer(), complex)
            split = None
            if total[0] and depth < MAX_DEPTH:
                split = _best_split(np.stack([summed.real, summed.imag]), total, _considered(seed, tree, node, trees, bins.width), bins)
            kinds, names = [pa.int32()] * 4 + [pa.list_(pa.float64())], ["tree", "node", "feature", "cut", "stats"]
            return pa.table([pa.array([v], k) for v, k in zip((number, node, *(split or (-1, 0)), total.tolist()), kinds)], names)

        found = blocks.mapInArrow(sums, "tree int, node int, total binary, filled binary, sums binary").groupBy("tree", "node").applyInArrow(best, NODE)
        open_nodes = [[] for _ in every]
        for r in found.collect():
            grown[r.tree][r.node] = (r.feature, r.cut, r.stats)
            feature[r.tree, r.node], cut[r.tree, r.node] = r.feature, r.cut
            if r.feature >= 0:
                open_nodes[r.tree] += [2 * r.node, 2 * r.node + 1]
    return [grown[k * trees : (k + 1) * trees] for k in range(len(shared.value))]


def _errors(blocks: DataFrame, shared: Broadcast, grown: list[list[dict]]) -> list[float]:
    """Root of the mean squared error of each fit on the fold that it leaves out."""
    judged = []
    for k, trees in enumerate(grown):
        if shared.value[k][0] is None:
            continue
        feature, cut, mean = np.full((len(trees), 2 << MAX_DEPTH), -1), np.zeros((len(trees), 2 << MAX_DEPTH), np.int64), np.zeros((len(trees), 2 << MAX_DEPTH))
        for tree, nodes in enumerate(trees):
            for i, (by, last, (n, total, _)) in nodes.items():
                feature[tree, i], cut[tree, i] = by, last
                if by < 0 and n:
                    mean[tree, i << MAX_DEPTH + 1 - i.bit_length()] = total / n
        judged.append((k, feature, cut, mean))

    def squares(batches):
        fits = [(*shared.value[k], _turns(feature, cut, shared.value[k][1]), mean) for k, feature, cut, mean in judged]
        for codes, y, _, fold in _unpacked(batches):
            for at, (left_out, _, own, turns, mean) in enumerate(fits):
                rows = np.flatnonzero(fold == left_out)
                leaves = _reached(own.take(codes[:, rows]), *turns, MAX_DEPTH)
                error = y[rows] - sum(m.take(leaf) for m, leaf in zip(mean, leaves)) / len(mean)
                yield pa.RecordBatch.from_pydict({"fit": pa.array([at], pa.int32()), "n": [len(rows)], "squares": [float(error @ error)]})

    sums = blocks.mapInArrow(squares, "fit int, n long, squares double").groupBy("fit").agg(F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse"))
    found = {r.fit: r.rmse for r in sums.collect()}
    return [found[at] for at in range(len(judged))]


def _model(spark: SparkSession, grown: list[dict], bins: Bins):
    """The ``pyspark.ml`` model made of the grown trees: a single tree or a forest."""
    sc = spark.sparkContext
    ml, impurities = sc._jvm.org.apache.spark.ml, sc._jvm.org.apache.spark.mllib.tree.impurity

    def impurity(stats):
        n, total, squares = stats
        return (squares - total * total / n) / n

    def node(tree: dict, i: int):
        feature, cut, stats = tree[i]
        numbers = sc._gateway.new_array(sc._jvm.double, 3)
        for k, s in enumerate(stats):
            numbers[k] = float(s)
        n, total, squares = stats
        mean, spread = (total / n, impurity(stats)) if n else (0.0, 0.0)
        held = impurities.VarianceCalculator(numbers, int(n))
        if feature < 0:
            return ml.tree.LeafNode(mean, spread, held)
        left, right = tree[2 * i][2], tree[2 * i + 1][2]
        gain = spread - left[0] / n * impurity(left) - right[0] / n * impurity(right)
        split = ml.tree.ContinuousSplit(feature, float(bins.thresholds[cut - feature]))
        return ml.tree.InternalNode(mean, spread, gain, node(tree, 2 * i), node(tree, 2 * i + 1), split, held)

    kind = ml.regression.DecisionTreeRegressionModel
    if len(grown) == 1:
        return DecisionTreeRegressionModel(kind(node(grown[0], 1), bins.width))
    trees = sc._gateway.new_array(kind, len(grown))
    for i, tree in enumerate(grown):
        trees[i] = kind(node(tree, 1), bins.width)
    forest = ml.regression.RandomForestRegressionModel(trees, bins.width)
    # Predictions are sums over the trees divided by this parameter.
    forest.set(forest.numTrees(), len(grown))
    return RandomForestRegressionModel(forest)


def fit_trees(rows: DataFrame, label: str, width: int, trees: int = 1, seed: int = 42):
    """A regression tree, or a forest of several, fitted on ``features`` (``width`` positions) and ``label``.

    ``draw`` holds 64 random bits for each row. They decide its place in the
    bootstrap samples, so a fit repeats on any cluster.
    """
    return fit_without_folds(rows.withColumn("fold", F.lit(0)), label, width, [None], trees, seed)[0]


def fit_without_folds(rows: DataFrame, label: str, width: int, left_out: Sequence[int | None], trees: int = 1, seed: int = 42) -> list:
    """As :func:`fit_trees`, one model for each entry of ``left_out``: the ``fold`` that it does not see, or None.

    All models grow in the same passes over the rows.
    """
    grown, bins, _ = _fits(rows, label, width, left_out, trees, seed)
    return [_model(rows.sparkSession, each, b) for each, b in zip(grown, bins)]


def fit_and_validate(rows: DataFrame, label: str, width: int, folds: int, trees: int = 1, seed: int = 42) -> tuple[object, list[float]]:
    """As :func:`fit_trees`, and the root mean squared error on each ``fold``, from 0, of the same fit without it."""
    grown, bins, errors = _fits(rows, label, width, [*range(folds), None], trees, seed, judge=True)
    return _model(rows.sparkSession, grown[-1], bins[-1]), errors


def _fits(rows: DataFrame, label: str, width: int, left_out: Sequence[int | None], trees: int, seed: int, judge: bool = False):
    """Nodes and bins of every fit and, to ``judge`` them, their errors on the folds left out."""
    spark = rows.sparkSession
    rows = rows.select("features", F.col(label).cast("double").alias(label), "draw", F.col("fold").cast("int").alias("fold"))
    counts = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    n = sum(counts.values())
    bins = find_bins(rows, counts, width, left_out)
    merged, own = _merged(bins)
    tasks = max(min(spark.sparkContext.defaultParallelism, n // BLOCK_ROWS), -(-n // TASK_ROWS), 1)
    blocks = _blocks(rows.repartition(tasks, "draw"), label, merged).persist(StorageLevel.DISK_ONLY)
    shared = spark.sparkContext.broadcast(list(zip(left_out, bins, own)))
    try:
        grown = _grow(blocks, shared, trees, seed)
        return grown, bins, _errors(blocks, shared, grown) if judge else []
    finally:
        shared.unpersist()
        blocks.unpersist()
