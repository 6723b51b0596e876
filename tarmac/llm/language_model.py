"""Log-likelihood of whole documents under a gated recurrent language model.

Every word belongs to a class. A small gated recurrent unit predicts the class
of the next word from all words before it in the document, and then the word
within its class: the words of a class are the leaves of a binary tree, and the
state decides at every node between its sides (a hierarchical softmax, which
starts from the words' shares of the corpus counts). Frequent words are known to
every executor; all other words form one class, have their shares of the counts in it
and get these by a join, so the vocabulary has no limit. The recurrent part is
trained in numpy with backpropagation through a fixed number of steps, while the
state runs on from window to window to the end of each document, in training as
in scoring. All documents take part: in each round every task goes on from the
common weights with its share of them, and the results are averaged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import read_table, stored
from tarmac.llm.words import keyed_texts, slices, split_words

#: Stands for the end of a text in the counts; no word is empty.
END = b""
_LOWEST = 1e-30


@dataclass
class Vocabulary:
    """The frequent words, sorted by hash, with counts, ranks and classes; ``classes`` counts the end and the rare words too."""

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    word_class: np.ndarray
    classes: int
    end_count: int

    def finder(self):
        """A function from word hashes to numbers of frequent words, -1 for others."""
        if not len(self.hashes):
            return lambda h: np.full(len(h), -1)
        shift = np.uint64(44)
        begin = np.searchsorted(self.hashes, np.arange((1 << 20) + 1, dtype=np.uint64) << shift).astype(np.int32)
        begin[-1] = len(self.hashes)
        most, last = int(np.diff(begin).max()), len(self.hashes) - 1

        def find(h: np.ndarray) -> np.ndarray:
            out, slot = np.full(len(h), -1, dtype=np.int32), begin[h >> shift]
            for k in range(most):
                at = np.minimum(slot + k, last)
                out = np.where(self.hashes[at] == h, at, out)
            return out

        return find


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all whole texts, A-Z lower-cased; the empty word counts the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(1), 8 << 20):
                words = split_words(data, offsets, lower=True)
                _, at, n = np.unique(words.hashes(), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([words.take(at), pa.array(n)], ["word", "n"])
                yield pa.RecordBatch.from_arrays([pa.array([END], pa.binary()), pa.array([end - begin])], ["word", "n"])

    return keyed_texts(docs).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _word_hashes(column: pa.Array) -> np.ndarray:
    parts = [split_words(data, offsets).hashes() for _, _, data, offsets in slices(column)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _summed(parts: DataFrame, table: Callable[[Iterator[pa.RecordBatch]], np.ndarray], rows: int, width: int, block: int = 4096) -> np.ndarray:
    """The sum of the tables (``rows`` by ``width``) that the tasks make of their rows.

    Tasks send only rows that hold something, in half precision beside each row's
    largest value; the executors add them up in blocks.
    """

    def packed(number: int, part: np.ndarray) -> pa.RecordBatch:
        at = np.flatnonzero(part.any(axis=1))
        most = np.abs(part[at]).max(axis=1, keepdims=True)
        columns = [at.astype("<i4"), most, (part[at] / most).astype(np.float16)]
        return pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([c.tobytes()]) for c in columns)], ["block", "at", "most", "sums"])

    def add_to(part: np.ndarray, at: pa.Scalar, most: pa.Scalar, sums: pa.Scalar) -> None:
        share = np.frombuffer(sums.as_buffer(), np.float16).reshape(-1, width)
        part[np.frombuffer(at.as_buffer(), "<i4")] += share * np.frombuffer(most.as_buffer(), np.float32)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = table(batches).astype(np.float32)
        for a in range(0, rows, block):
            if own[a : a + block].any():
                yield packed(a // block, own[a : a + block])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, *part in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                add_to(sums.setdefault(number, np.zeros((block, width), np.float32)), *part)
        for number, part in sums.items():
            yield packed(number, part)

    out, kind = np.zeros((-(-rows // block) * block, width), np.float32), "block long, at binary, most binary, sums binary"
    whole = parts.mapInArrow(run, kind).repartition("block").mapInArrow(add, kind).toArrow()
    for number, *part in zip(whole["block"].to_pylist(), whole["at"], whole["most"], whole["sums"]):
        add_to(out[number * block : (number + 1) * block], *part)
    return out[:rows]


def _numbers(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of texts as word numbers, and the first word of each."""
    for batch in batches:
        for _, _, data, offsets in slices(batch.column(0), most):
            yield data.view("<i4"), offsets // 4


def _word_groups(texts: DataFrame, v: Vocabulary, groups: int, seed: int, common: int = 800, width: int = 10) -> np.ndarray:
    """Group frequent words by the kind of texts they occur in; a kind is a text's place on the main axes of its common words."""
    ranks, size = v.ranks, len(v.ranks)

    def shares(number: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        rank = np.where(number >= 0, ranks[number], common)
        table = np.sqrt(np.bincount((text * common + rank)[rank < common], minlength=(len(first) - 1) * common)).reshape(-1, common).astype(np.float32)
        return text, table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)

    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros((common + 1, common))
        for number, first in _numbers(batches):
            _, table = shares(number, first)
            out[:-1] += table.T @ table
            out[-1] += table.sum(axis=0)
        return out

    found = _summed(texts, products, common + 1, common).astype(float)
    mean = found[-1] / max(1, v.end_count)
    axes = np.linalg.eigh(found[:-1] - v.end_count * np.outer(mean, mean))[1][:, -width:]

    def places(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros((size, width + 1))
        for number, first in _numbers(batches):
            text, table = shares(number, first)
            kind = (table - mean) @ axes
            pair = np.unique((text * size + number)[number >= 0])
            word, text = pair % size, pair // size
            out[:, width] += np.bincount(word, minlength=size)
            for k in range(width):
                out[:, k] += np.bincount(word, weights=kind[text, k], minlength=size)
        return out

    sums = _summed(texts, places, size, width + 1).astype(float)
    place, weight = sums[:, :width] / np.maximum(sums[:, width:], 1), sums[:, width]
    random = np.random.default_rng(seed)
    centre = place[random.choice(size, min(groups, size), replace=False, p=weight / weight.sum())]
    for _ in range(15):
        own = ((centre**2).sum(axis=1) - 2 * place @ centre.T).argmin(axis=1)
        for k in range(len(centre)):
            if (own == k).any():
                centre[k] = np.average(place[own == k], axis=0, weights=weight[own == k])
    return own


def _classes(counts: np.ndarray, group: np.ndarray, bins: int) -> np.ndarray:
    """Cut every group into classes of about equal mass, frequent words first."""
    order = np.lexsort((-counts, group))
    mass = np.cumsum(counts[order].astype(float))
    head = np.searchsorted(group[order], group[order])
    before = np.concatenate(([0], mass))[head]
    whole = np.bincount(group, weights=counts)[group[order]]
    bin_ = np.minimum(((mass - counts[order] / 2 - before) / whole * bins).astype(np.int64), bins - 1)
    out = np.empty(len(counts), dtype=np.int64)
    out[order] = np.unique(group[order] * bins + bin_, return_inverse=True)[1]
    return out


@dataclass
class WordTree:
    """The nodes above each word in the tree of its class: ``first[w]:first[w + 1]`` are those of word ``w``.

    ``side`` is 1 or -1 for the side of the word, ``odds`` the log odds of side 1
    by the counts. The last word stands for all that have no tree.
    """

    first: np.ndarray
    node: np.ndarray
    side: np.ndarray
    odds: np.ndarray

    @classmethod
    def build(cls, counts: np.ndarray, word_class: np.ndarray) -> WordTree:
        """Halve the mass of every class again and again, frequent words first."""
        order = np.lexsort((-counts, word_class))
        mass = np.concatenate(([0.0], np.cumsum(counts[order], dtype=float)))
        a = np.flatnonzero(np.diff(word_class[order], prepend=-1))
        b, nodes = np.append(a[1:], len(order))[: len(a)], 0
        words, above, sides, odds = [order[:0]], [order[:0]], [order[:0]], [mass[:0]]
        while (many := b - a > 1).any():
            a, b = a[many], b[many]
            middle = np.clip(np.searchsorted(mass, (mass[a] + mass[b]) / 2), a + 1, b - 1)
            size = b - a
            own = np.repeat(np.arange(len(a)), size)
            at = np.arange(len(own)) + np.repeat(a - np.cumsum(size) + size, size)
            words.append(order[at])
            above.append(nodes + own)
            sides.append(np.where(at < middle[own], 1, -1))
            odds.append(np.log((mass[middle] - mass[a]) / (mass[b] - mass[middle])))
            nodes += len(a)
            a, b = np.concatenate([a, middle]), np.concatenate([middle, b])
        word = np.concatenate(words)
        by_word = np.argsort(word, kind="stable")
        first = np.searchsorted(word[by_word], np.arange(len(counts) + 2))
        return cls(first, np.concatenate(above)[by_word].astype(np.int32), np.concatenate(sides)[by_word].astype(np.int8), np.concatenate(odds).astype(np.float32))

    def paths(self, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """Places in ``words`` of those with nodes above them; for all these nodes the word (by place), number and side; the first node of each word."""
        n = self.first[words + 1] - self.first[words]
        at = np.flatnonzero(n)
        n = n[at]
        head = np.cumsum(n) - n
        step = np.arange(n.sum()) + np.repeat(self.first[words[at]] - head, n)
        return at, np.repeat(np.arange(len(at)), n), self.node[step], self.side[step], head


def _sum_rows(key: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, and the sum of the rows of each."""
    order = np.argsort(key, kind="stable")
    head = np.flatnonzero(np.diff(key[order], prepend=-1))
    return key[order[head]], np.add.reduceat(rows[order], head, axis=0) if len(head) else rows[:0]


@dataclass
class Recurrent:
    """A gated recurrent unit over word inputs with a softmax over classes and trees of words below them.

    ``inputs`` has a row for each class and the most frequent words; ``before``
    adds what each word says by itself, brought to full width by ``lift``.
    ``ask`` turns a state into the vector that the trees' ``nodes`` are compared with.
    """

    inputs: np.ndarray
    turn: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    lift: np.ndarray
    ask: np.ndarray
    before: np.ndarray
    nodes: np.ndarray
    tree: WordTree

    @classmethod
    def fresh(cls, inputs: int, hidden: int, classes: int, seed: int, tree: WordTree | None = None, width: int = 16) -> Recurrent:
        r = np.random.default_rng(seed)
        some = lambda *shape: (r.normal(size=shape) / np.sqrt(hidden)).astype(np.float32)
        none = lambda *shape: np.zeros(shape, np.float32)
        tree = tree or WordTree.build(np.zeros(0, np.int64), np.zeros(0, np.int64))
        return cls(
            some(inputs, 3 * hidden), some(hidden, 3 * hidden), some(hidden, classes), none(classes), some(width, 3 * hidden), some(hidden, width),
            some(len(tree.first) - 1, width), none(len(tree.odds), width), tree,
        )

    def __getstate__(self) -> dict:
        """Rows of single words travel to the executors in half precision; there are very many of them."""
        return self.__dict__ | {"before": self.before.astype(np.float16), "nodes": self.nodes.astype(np.float16)}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, before=state["before"].astype(np.float32), nodes=state["nodes"].astype(np.float32))

    def shared(self) -> list[np.ndarray]:
        """The weights that every word trains; those of single words are ``before`` and ``nodes``."""
        return [self.inputs, self.turn, self.out, self.bias, self.lift, self.ask]

    def read(self, codes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """What the unit takes in for words given by input code and number."""
        return self.inputs[codes] + self.before[words] @ self.lift

    def log_words(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural log probability of each word within its class; 0 for words without a tree."""
        at, word, node, side, head = self.tree.paths(words)
        out = np.zeros(len(words), np.float32)
        if len(at):
            score = self.tree.odds[node] + np.einsum("ij,ij->i", (states[at] @ self.ask)[word], self.nodes[node])
            out[at] = -np.add.reduceat(np.logaddexp(0, -side * score), head)
        return out

    def step(self, x: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what training needs: gates, candidate and its recurrent part."""
        k = state.shape[1]
        past = state @ self.turn
        gates = np.tanh(0.5 * (x[:, : 2 * k] + past[:, : 2 * k])) * 0.5 + 0.5
        new = np.tanh(x[:, 2 * k :] + gates[:, k:] * past[:, 2 * k :])
        return new + gates[:, :k] * (state - new), gates, new, past[:, 2 * k :]

    def log_classes(self, states: np.ndarray) -> np.ndarray:
        score = states @ self.out + self.bias
        score -= score.max(axis=-1, keepdims=True)
        return score - np.log(np.exp(score).sum(axis=-1, keepdims=True))


def _lanes(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Deal texts to lanes of about equal length: lane and first step of each, number of lanes and steps."""
    n = int(np.clip(lengths.sum() // max(1, lengths.max(initial=1)), 1, most))
    heap, lane, start = [(0, i) for i in range(n)], np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for d in np.argsort(-lengths, kind="stable").tolist():
        used, i = heap[0]
        lane[d], start[d] = i, used
        heapq.heapreplace(heap, (used + int(lengths[d]), i))
    return lane, start, n, max(used for used, _ in heap)


def _grid(first: np.ndarray, most: int, *columns: tuple[np.ndarray, int]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Lay texts out in lanes: the place of every token, a mark where a text goes on, and the columns (with a filler)."""
    lengths = np.diff(first)
    lane, start, n, steps = _lanes(lengths, most)
    place = np.repeat(start * n + lane, lengths) + (np.arange(first[-1]) - np.repeat(first[:-1], lengths)) * n
    goes_on = np.ones(steps * n, dtype=np.float32)
    goes_on[start * n + lane] = 0
    tables = []
    for values, filler in columns:
        table = np.full(steps * n, filler, dtype=np.int32)
        table[place] = values
        tables.append(table.reshape(steps, n))
    return place, goes_on.reshape(steps, n, 1), tables


class Steps:
    """What the optimiser remembers between windows and, averaged like the weights, between rounds."""

    def __init__(self, net: Recurrent) -> None:
        self.count = 0
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.shared()]
        self.squares = [np.ones(len(w), np.float32) for w in (net.before, net.nodes)]
        self.seen = [np.zeros(len(w), np.float32) for w in (net.before, net.nodes)]


def train_recurrent(net: Recurrent, steps: Steps, first: np.ndarray, inputs: np.ndarray, targets: np.ndarray, said: np.ndarray, heard: np.ndarray, window: int = 24, lanes: int = 96, rate: float = 0.01) -> None:
    """Fit by backpropagation through ``window`` steps; states run on across windows and restart with each text.

    ``said`` and ``heard`` are the word numbers of the targets and of the inputs.
    """
    none = len(net.before) - 1
    _, goes_on, (x, y, said, heard) = _grid(first, lanes, (inputs, 0), (targets, -1), (said, none), (heard, none))
    weights, k = net.shared(), net.turn.shape[0]
    state = np.zeros((x.shape[1], k), np.float32)
    for a in range(0, len(x), window):
        xs, ys, on = x[a : a + window], y[a : a + window], goes_on[a : a + window]
        own = heard[a : a + window].ravel()
        read = net.read(xs, heard[a : a + window])
        kept, states = [], []
        for t in range(len(xs)):
            before = state * on[t]
            state, *rest = net.step(read[t], before)
            kept.append((before, *rest))
            states.append(state)
        states = np.stack(states)
        slope = np.exp(net.log_classes(states))
        live = ys >= 0
        n = np.float32(max(1, live.sum()))
        np.subtract.at(slope.reshape(-1, slope.shape[-1]), (np.flatnonzero(live), ys[live]), 1)
        slope *= live[:, :, None] / n
        grads = [np.zeros_like(w) for w in weights]
        grads[2], grads[3] = np.einsum("tbh,tbc->hc", states, slope, optimize=True), slope.sum(axis=(0, 1))
        back, flow = slope @ net.out.T, np.zeros_like(state)
        at, word, node, side, head = net.tree.paths(said[a : a + window].ravel())
        rows = []
        if len(at):
            asked = states.reshape(-1, k)[at]
            vectors, question = net.nodes[node], (asked @ net.ask)[word]
            score = net.tree.odds[node] + np.einsum("ij,ij->i", question, vectors)
            miss = (np.tanh(0.5 * score) * 0.5 + 0.5 - (side > 0)).astype(np.float32)[:, None]
            pull = np.add.reduceat(miss * vectors, head, axis=0) / n
            grads[5] = asked.T @ pull
            back.reshape(-1, k)[at] += pull @ net.ask.T
            rows.append((net.nodes, steps.squares[1], steps.seen[1], *_sum_rows(node, miss * question)))
        into = np.empty((len(xs), x.shape[1], 3 * k), np.float32)
        for t in range(len(xs) - 1, -1, -1):
            before, gates, new, past = kept[t]
            d = back[t] + flow
            z, r = gates[:, :k], gates[:, k:]
            d_new = d * (1 - z) * (1 - new * new)
            into[t, :, :k] = d * (before - new) * z * (1 - z)
            into[t, :, k : 2 * k] = d_new * past * r * (1 - r)
            into[t, :, 2 * k :] = d_new
            through = into[t].copy()
            through[:, 2 * k :] *= r
            grads[1] += before.T @ through
            flow = (d * z + through @ net.turn.T) * on[t]
        into = into.reshape(-1, 3 * k)
        code, sums = _sum_rows(xs.ravel(), into)
        grads[0][code] = sums
        grads[4] = net.before[own].T @ into
        rows.append((net.before, steps.squares[0], steps.seen[0], *_sum_rows(own, into @ net.lift.T * n)))
        steps.count += 1
        size = np.sqrt(sum(float((g * g).sum()) for g in grads))
        for w, g, (m, v) in zip(weights, grads, steps.moments):
            g *= min(1.0, 1.0 / max(size, 1e-9))
            m += 0.1 * (g - m)
            v += 0.005 * (g * g - v)
            w -= rate * (m / (1 - 0.9**steps.count)) / (np.sqrt(v / (1 - 0.995**steps.count)) + 1e-7)
        for w, square, seen, key, g in rows:  # rows of single words: steps shrink with what each row has seen
            seen[key] += 1
            square[key] += (g * g).mean(axis=1)
            w[key] -= 5 * rate * g / np.sqrt(square[key])[:, None]


@dataclass
class LanguageModel:
    """Counts of all words as a table, the frequent ones and the recurrent part as arrays."""

    counts: DataFrame
    vocabulary: Vocabulary
    net: Recurrent
    own_inputs: int
    tokens: int
    types: int

    def codes(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes and network inputs of words given by their number (-1: rare)."""
        v = self.vocabulary
        rare = v.classes - 1
        kind = np.where(number >= 0, v.word_class[number], rare) if len(v.word_class) else np.full(len(number), rare)
        rank = np.where(number >= 0, v.ranks[number], self.own_inputs) if len(v.ranks) else np.full(len(number), self.own_inputs)
        return kind, np.where(rank < self.own_inputs, rank, self.own_inputs + kind)

    def laid_out(self, first: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, ...]:
        """Edges, input codes, target classes, and the word numbers of targets and inputs, of texts with their ends."""
        end, none = self.vocabulary.classes - 2, len(self.vocabulary.hashes)
        edges, targets, inputs = _with_ends(first, *self.codes(number), end, self.own_inputs + end)
        number = np.where(number >= 0, number, none)
        return edges, inputs, targets, *_with_ends(first, number, number, none, none)[1:]


def _with_ends(first: np.ndarray, kind: np.ndarray, code: np.ndarray, end_class: int, end_code: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Targets (words, then the end) and inputs (the end, then words) of every text."""
    n = np.diff(first)
    edges = first + np.arange(len(first))
    word = np.arange(first[-1]) + np.repeat(np.arange(len(n)), n)
    targets, inputs = np.full(edges[-1], end_class), np.full(edges[-1], end_code)
    targets[word], inputs[word + 1] = kind, code
    return edges, targets, inputs


def _train_round(model: LanguageModel, steps: Steps, texts: DataFrame, rate: float, part: int = 2_000_000) -> None:
    """Let every task train on its texts from the model's weights, ``part`` words at a time, and take the average.

    Shared weights count by the words of the task, those of single words by how often the task changed them.
    """
    light = LanguageModel(None, model.vocabulary, model.net, model.own_inputs, model.tokens, model.types)
    width = model.net.nodes.shape[1] + 1

    def shared(net: Recurrent, steps: Steps) -> list[np.ndarray]:
        return [*net.shared(), *(x for pair in steps.moments for x in pair)]

    def table(net: Recurrent, steps: Steps) -> np.ndarray:
        flat = np.concatenate([w.ravel() for w in shared(net, steps)])
        own = np.column_stack([np.concatenate([net.before, net.nodes]), np.concatenate(steps.squares)])
        return np.concatenate([own, np.pad(flat, (0, -len(flat) % width)).reshape(-1, width)])

    def run(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        net, old, words = light.net, table(light.net, steps), 0
        numbers, lengths, held = [], [], 0

        def train() -> None:
            lanes = int(np.clip(held // 4000, 96, 384))
            train_recurrent(net, steps, *light.laid_out(np.cumsum([0, *np.concatenate(lengths)]), np.concatenate(numbers)), lanes=lanes, rate=rate)

        for number, first in _numbers(batches):
            numbers.append(number.copy())
            lengths.append(np.diff(first))
            held, words = held + len(number), words + len(number) + len(first) - 1
            if held >= part:
                train()
                numbers, lengths, held = [], [], 0
        if lengths:
            train()
        new = table(net, steps)
        weight = np.concatenate([*steps.seen, np.full(len(new) - len(net.before) - len(net.nodes), words, np.float32)])[:, None]
        return np.concatenate([(new - old) * weight, weight], axis=1)

    now = table(model.net, steps)
    sums = _summed(texts, run, len(now), width + 1)
    now += sums[:, :width] / np.maximum(sums[:, width:], 1)
    a, b = len(model.net.before), len(model.net.before) + len(model.net.nodes)
    model.net.before[:], model.net.nodes[:], flat = now[:a, :-1], now[a:b, :-1], now[b:].ravel()
    steps.squares = [now[:a, -1].copy(), now[a:b, -1].copy()]
    for w in shared(model.net, steps):
        w[...], flat = flat[: w.size].reshape(w.shape), flat[w.size :]
    for _, v in steps.moments:
        np.maximum(v, 0, out=v)
    steps.count += 1000  # the moments no longer start from zero


def train_language_model(
    docs: DataFrame, frequent: int = 250_000, groups: int = 12, bins: int = 4, hidden: int = 32, own_inputs: int = 500, rounds: int = 4, rate: float = 0.004, trainer_words: int = 2_000_000, seed: int = 0
) -> LanguageModel:
    """Learn word counts, word groups and the recurrent part from all ``docs``.

    The ``frequent`` most frequent words are sent to all executors. The
    documents are dealt to ``rounds`` by a hash of their id, and each serves once.
    In a round, every task trains a copy of the network on ``trainer_words`` words
    or more, so what is sent back follows from the words, not from how the input
    is cut.
    """
    counts = stored(count_words(docs), "word-counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.octet_length("word") > 0).orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    words = pa.concat_arrays(top["word"].chunks) if top.num_rows else pa.array([], pa.binary())
    hashes = _word_hashes(words)
    order = np.argsort(hashes)
    ends = counts.where(F.octet_length("word") == 0).first()
    number = np.array(top["n"].to_numpy(), dtype=np.int64)[order]
    v = Vocabulary(hashes[order], number, order, np.zeros(len(order), np.int64), 3, ends.n if ends else 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = v.finder()
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(1)):
                w = split_words(data, offsets, lower=True)
                found = np.ascontiguousarray(find(w.hashes()), dtype="<i4")
                column = pa.Array.from_buffers(pa.binary(), end - begin, [None, pa.py_buffer((w.first * 4).astype(np.int32)), pa.py_buffer(found)])
                yield pa.RecordBatch.from_arrays([column, batch.column(0).slice(begin, end - begin)], ["words", "round"])

    dealt = keyed_texts(docs).select(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)).alias("round"), "body")
    texts = stored(dealt.mapInArrow(run, "words binary, round long"), "word-numbers")
    if len(v.hashes):
        v.word_class = _classes(v.counts, _word_groups(texts, v, groups, seed), bins)
        v.classes = int(v.word_class.max()) + 3
    own = min(own_inputs, len(v.hashes))
    net = Recurrent.fresh(own + v.classes, hidden, v.classes, seed, WordTree.build(v.counts, v.word_class))
    model = LanguageModel(counts, v, net, own, int(tokens), int(types))
    steps = Steps(net)
    trainers = max(1, int(tokens) // (rounds * trainer_words))
    for k in range(rounds):
        _train_round(model, steps, texts.where(F.col("round") == k).select("words").coalesce(trainers), rate * (1 - 0.9 * k / rounds))
    return model


def _class_scores(net: Recurrent, edges: np.ndarray, inputs: np.ndarray, targets: np.ndarray, said: np.ndarray | None = None, heard: np.ndarray | None = None, lanes: int = 384, window: int = 32) -> np.ndarray:
    """Natural log probability of every token, given all tokens before it in its text: of its class, and of the word in it if numbers are given."""
    none = len(net.before) - 1
    place, goes_on, (x, y, said, heard) = _grid(edges, lanes, (inputs, 0), (targets, 0), (none if said is None else said, none), (none if heard is None else heard, none))
    out, state = np.empty(y.shape, np.float32), np.zeros((x.shape[1], net.turn.shape[0]), np.float32)
    for a in range(0, len(x), window):
        read = net.read(x[a : a + window], heard[a : a + window])
        states = np.empty((len(read), *state.shape), np.float32)
        for t in range(len(states)):
            state = net.step(read[t], state * goes_on[a + t])[0]
            states[t] = state
        out[a : a + window] = np.take_along_axis(net.log_classes(states), y[a : a + window, :, None], axis=2)[:, :, 0]
        out[a : a + window] += net.log_words(states.reshape(-1, states.shape[2]), said[a : a + window].ravel()).reshape(states.shape[:2])
    return out.ravel()[place]


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under the model and under smoothed word counts.

    Returns one row per row of ``docs``: ``doc_id, n_tokens`` (words and the
    end), ``n_known`` (tokens seen in training), ``base_score`` (sum of
    log10((count + 1) / (tokens + types + 1))) and ``score``. Empty and null
    texts consist of their end. Other columns are ignored.
    """
    v, net = model.vocabulary, model.net
    log_count = np.append(np.log10(v.counts + 1.0), 0.0)
    rare_tokens = model.tokens - v.end_count - int(v.counts.sum())
    rare_types = model.types - len(v.counts) - (v.end_count > 0)
    schema = "row long, doc_id long, n_tokens long, n_known long, n_rare long, base double, score double, word binary, times long"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = v.finder()
        for batch in batches:
            rows, found, lengths = batch.column(2).to_numpy(), [], []
            for begin, _, data, offsets in slices(batch.column(1)):
                w = split_words(data, offsets, lower=True)
                h = w.hashes()
                found.append(find(h))
                lengths.append(w.counts())
                at = np.flatnonzero(found[-1] < 0)
                text = w.doc()[at]
                order = np.lexsort((h[at], text))
                at, text = at[order], text[order]
                new = np.ones(len(at), dtype=bool)
                new[1:] = (h[at[1:]] != h[at[:-1]]) | (text[1:] != text[:-1])
                head = np.flatnonzero(new)
                none = [pa.nulls(len(head), pa.int64())] * 4 + [pa.nulls(len(head), pa.float64())] * 2
                times = pa.array(np.diff(np.append(head, len(at))))
                yield pa.RecordBatch.from_arrays([pa.array(rows[begin + text[head]]), *none, w.take(at[head]), times], names=names)
            if not found:
                continue
            number, first = np.concatenate(found), np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
            edges, *tokens = light.laid_out(first, number)
            sums = lambda values, cut: np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[cut])
            n_known, n = sums(number >= 0, first).astype(np.int64), np.diff(first)
            score = sums(_class_scores(net, edges, *tokens), edges) / np.log(10)
            base = sums(log_count[number], first) + np.log10(v.end_count + 1)
            columns = [rows, None, n + 1, n_known + (v.end_count > 0), n - n_known, base, score]
            arrays = [batch.column(0) if c is None else pa.array(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*arrays, pa.nulls(len(n), pa.binary()), pa.nulls(len(n), pa.int64())], names=names)

    light = LanguageModel(None, v, net, model.own_inputs, model.tokens, model.types)
    texts = keyed_texts(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    parts = stored(texts.mapInArrow(run, schema), "text-scores")
    log_n = F.log10(F.coalesce("n", F.lit(0)) + 1.0)
    counted = (
        parts.where("word is not null").select("row", "word", "times").join(model.counts, "word", "left")
        .groupBy("row").agg(F.sum(F.col("times") * log_n).alias("logs"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return parts.where("word is null").drop("word", "times").join(counted, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(model.tokens + model.types + 1))).alias("base_score"),
        (F.col("score") + logs - F.col("n_rare") * float(np.log10(rare_tokens + rare_types + 1))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents`` under a model of six sevenths of them; the rest is marked as held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
