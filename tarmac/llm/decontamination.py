"""Find benchmark items inside documents, also when they are reworded.

Latent semantic retrieval. Documents are cut into overlapping passages, weighted
by TF-IDF over the words of the benchmark. A randomised singular value
decomposition of that matrix, summed up by all executors in one pass, gives a
small space in which passages and pieces of items are compared by cosine. Close
pairs are then checked on the words themselves: the longest common subsequence
must cover most of the item, and its answer must be there too.

The benchmark is a stated set of queries and is searched block by block; what
the executors receive is bounded by the block, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import read_table, stored
from tarmac.llm.words import keyed_texts, slices, split_words

#: Words of half a passage; a passage is two of these, so that any run of this many words lies in one.
STRETCH = 16

#: Weighted words whose vectors a task holds at a time.
_WORDS_AT_ONCE = 20_000


def _word_lists(texts: list[str | None]) -> list[np.ndarray]:
    """The word hashes of each text, A-Z lower-cased."""
    out: list[np.ndarray] = []
    for _, _, data, offsets in slices(pa.array([(t or "").encode() for t in texts], pa.binary())):
        words = split_words(data, offsets, lower=True)
        out += np.split(words.hashes(), words.first[1:-1])
    return out


@dataclass
class _Terms:
    """A sorted vocabulary of word hashes with a quick test for words outside."""

    hashes: np.ndarray

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known words in ``h``, and their numbers."""
        at = np.flatnonzero(self.maybe[h >> np.uint64(44)])
        k = np.minimum(np.searchsorted(self.hashes, h[at]), max(len(self.hashes) - 1, 0))
        hit = self.hashes[k] == h[at] if len(self.hashes) else np.zeros(0, dtype=bool)
        return at[hit], k[hit]


def _stretches(first: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and stretch number of words; numbers leave a gap between texts."""
    size = np.diff(first) // STRETCH + 2
    text = np.searchsorted(first, at, side="right") - 1
    return text, (np.cumsum(size) - size)[text] + (at - first[text]) // STRETCH


def _passages(number: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over each stretch and over it with the next, where they hold two weighted words or more: first row, vector."""
    head = np.flatnonzero(np.diff(number, prepend=-1))
    n = np.diff(np.append(head, len(number)))
    alone = np.add.reduceat(vectors, head, axis=0) if len(head) else vectors[:0]
    pair = np.flatnonzero(np.diff(number[head]) == 1)
    full = np.flatnonzero(n > 1)
    return np.concatenate([head[full], head[pair]]), np.concatenate([alone[full], alone[pair] + alone[pair + 1]])


def _counts(texts: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """How often every term occurs in all texts, and the number of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total, n = _Terms(terms), np.zeros(len(terms), dtype=np.int64), 0
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(1)):
                h = split_words(data, offsets, lower=True).hashes()
                total += np.bincount(known.find(h)[1], minlength=len(terms))
                n += len(h)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], n))], ["term", "n"])

    out = np.zeros(len(terms) + 1, dtype=np.int64)
    for term, n in texts.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).toLocalIterator():
        out[term] = n
    return out[:-1], int(out[-1])


def _sketch_rows(h: np.ndarray, first: np.ndarray, known: _Terms, probe: np.ndarray, out: np.ndarray) -> None:
    """Add the passages' share of (counts' counts) probe to ``out``."""
    at, term = known.find(h)
    if not len(at):
        return
    number = _stretches(first, at)[1]
    head = np.flatnonzero(np.diff(number, prepend=-1))
    sums = np.add.reduceat(probe[term], head, axis=0)
    rows = np.repeat(np.arange(len(head)), np.diff(np.append(head, len(term))))
    order = np.argsort(term, kind="stable")
    begin = np.flatnonzero(np.diff(term[order], prepend=-1))
    out[term[order[begin]]] += np.add.reduceat(sums[rows[order]], begin, axis=0)


def _sketch(texts: DataFrame, terms: np.ndarray, probe: np.ndarray) -> np.ndarray:
    """The product of the passages' term-by-term matrix with ``probe``, summed over the corpus."""
    width = probe.shape[1]

    def rows(total: np.ndarray) -> pa.RecordBatch:
        seen = np.flatnonzero(total.any(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(seen), pa.array([r.tobytes() for r in total[seen]], pa.binary())], ["term", "sums"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Terms(terms), np.zeros((len(terms), width), dtype=np.float32)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(1)):
                words = split_words(data, offsets, lower=True)
                _sketch_rows(words.hashes(), words.first, known, probe, total)
        yield rows(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(terms), width), dtype=np.float32)
        for batch in batches:
            for term, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[term] += np.frombuffer(sums.as_buffer(), dtype=np.float32)
        yield rows(total)

    out = np.zeros((len(terms), width))
    kind = "term long, sums binary"
    for term, sums in texts.mapInArrow(run, kind).repartition("term").mapInArrow(add, kind).toLocalIterator():
        out[term] += np.frombuffer(sums, dtype=np.float32)
    return out


def latent_space(sketch: np.ndarray, probe: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Projection of term counts onto the leading right singular vectors of the weighted passages.

    With A the weighted passage matrix, ``sketch`` and ``probe`` give A'A times a
    random matrix; its eigenvectors follow from that product alone.
    """
    product = weights[:, None] * sketch
    core = probe.T.astype(float) @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > max(values.max(initial=0), 1e-9) * 1e-7
    basis, size, _ = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return (weights[:, None] * basis[:, size > size.max(initial=0) * 1e-5]).astype(np.float32)


def common_subsequence(places: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``places`` has a bit for each position of a word in the item."""
    full = (1 << length) - 1
    row = full
    for w in words:
        hit = row & places.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return length - row.bit_count()


@dataclass
class _Item:
    name: str
    words: np.ndarray
    answer: frozenset[int]

    def __post_init__(self) -> None:
        self.own, self.times = np.unique(self.words, return_counts=True)
        self.places: dict[int, int] = {}
        for k, w in enumerate(self.words.tolist()):
            self.places[w] = self.places.get(w, 0) | 1 << k

    def shared(self, h: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Words that each region ``h[low:high]`` has in common with the item, order aside: no common subsequence is longer."""
        out, width = np.zeros(len(low), dtype=np.int64), len(self.own)
        step = max(1, 2_000_000 // max(width, int((high - low).max(initial=1))))
        for k in range(0, len(low), step):
            a, n = low[k : k + step], (high - low)[k : k + step]
            region = np.repeat(np.arange(len(a)), n)
            words = h[np.repeat(a - np.cumsum(n) + n, n) + np.arange(len(region))]
            place = np.minimum(np.searchsorted(self.own, words), width - 1)
            hit = self.own[place] == words
            seen = np.bincount(region[hit] * width + place[hit], minlength=len(a) * width).reshape(-1, width)
            out[k : k + step] = np.minimum(seen, self.times).sum(axis=1)
        return out


def _near(space: np.ndarray, term: np.ndarray, number: np.ndarray, pieces: np.ndarray, owner: np.ndarray, closeness: float) -> np.ndarray:
    """Pairs (place of a weighted word, item): a passage that starts with the word's stretch is close to a piece of the item."""
    out = [np.zeros((0, 2), dtype=np.int64)]
    for part in np.array_split(np.arange(len(term)), 1 + len(term) // _WORDS_AT_ONCE):
        if len(part) and part[0]:
            part = np.arange(np.searchsorted(number, number[part[0]] - 1), part[-1] + 1)
        row, vectors = _passages(number[part], space[term[part]])
        vectors = _unit(vectors)
        for k in range(0, len(row), 2048):
            near, piece = np.nonzero(vectors[k : k + 2048] @ pieces >= closeness)
            out.append(np.unique(np.stack([part[row[k + near]], owner[piece]], axis=1), axis=0))
    return np.unique(np.concatenate(out), axis=0)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _search(texts: DataFrame, items: list[_Item], terms: np.ndarray, space: np.ndarray, closeness: float, cover: float, answer_share: float) -> DataFrame:
    known = _Terms(terms)
    owner, pieces = [], []
    for i, item in enumerate(items):
        for a in range(0, max(1, len(item.words) - STRETCH // 2), STRETCH // 2):
            owner.append(i)
            pieces.append(space[known.find(item.words[a : a + STRETCH])[1]].sum(axis=0))
    owner, pieces = np.array(owner), _unit(np.array(pieces, dtype=np.float32)).T.copy()

    def matches(h: np.ndarray, first: np.ndarray, known: _Terms) -> dict[tuple[int, int], tuple[float, float]]:
        """Shares of the common subsequence and of the answer by text and item."""
        at, term = known.find(h)
        text, number = _stretches(first, at)
        pairs = _near(space, term, number, pieces, owner, closeness)
        pairs = pairs[np.argsort(pairs[:, 1], kind="stable")]
        found: dict[tuple[int, int], tuple[float, float]] = {}
        for group in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 1])) + 1) if len(pairs) else []:
            i, row = int(group[0, 1]), group[:, 0]
            item, d = items[i], text[row]
            start = first[d] + (at[row] - first[d]) // STRETCH * STRETCH
            reach = len(item.words) + len(item.words) // 4
            low, high = np.maximum(first[d], start - reach), np.minimum(first[d + 1], start + 2 * STRETCH + reach)
            likely = item.shared(h, low, high) >= cover * len(item.words)
            for d, a, b in zip(d[likely].tolist(), low[likely].tolist(), high[likely].tolist()):
                if found.get((d, i), (0.0,))[0] == 1.0:
                    continue
                region = h[a:b].tolist()
                share = common_subsequence(item.places, len(item.words), region) / len(item.words)
                answered = len(item.answer.intersection(region)) / max(1, len(item.answer))
                if share >= cover and (answered >= answer_share or not item.answer):
                    found[d, i] = max(found.get((d, i), (0.0, 0.0)), (share, answered))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Terms(terms)
        for batch in batches:
            ids, rows = batch.column(0), []
            for begin, _, data, offsets in slices(batch.column(1)):
                words = split_words(data, offsets, lower=True)
                found = matches(words.hashes(), words.first, known)
                rows += [(ids[begin + d].as_py(), items[i].name, *shares) for (d, i), shares in found.items()]
            names = ["doc_id", "item_id", "common_share", "answer_share"]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[j] for r in rows], kind) for j, kind in enumerate(kinds)], names=names)

    return texts.mapInArrow(run, "doc_id long, item_id string, common_share double, answer_share double")


def _rarest_of_pieces(term: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """The three rarest terms of each piece of an item (its terms by position), the piece with the rarest ones first."""
    pieces = [np.unique(term[a : a + STRETCH]) for a in range(0, len(term), STRETCH)]
    rarest = [p[np.argsort(n[p], kind="stable")[:3]] for p in pieces]
    return sorted(rarest, key=lambda p: (-len(p), n[p].sum()))


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 256,
    closeness: float = 0.4,
    cover: float = 0.6,
    answer_share: float = 0.5,
    common: float = 2e-5,
    fewest_words: int = 5,
    block: int = 500,
    item_col: str = "item_id",
    answer_col: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded.

    Returns one row per pair: ``doc_id``, ``item_id`` (as in the benchmark),
    ``common_share`` (longest common subsequence over the item's length, at
    least ``cover``) and ``answer_share`` (share of the answer's words found
    there, at least ``answer_share``). Without ``answer_col`` an item's rare
    words and the three rarest of each 16 words stand for its answer. Words that make up
    more than ``common`` of the corpus, not counting copies of the item itself,
    carry no weight, except the rarest three of 16 words in an item that would
    otherwise have no three weighted words close together. Items of fewer than ``fewest_words`` words, empty and null ones match
    nothing, nor do documents without text. Repeated rows are reported once
    each; other columns are ignored. ``block`` items are searched at a time.
    """
    texts = keyed_texts(docs)
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    asked = benchmark.select(F.col(item_col).cast("string").alias("name"), F.col("text").cast("string").alias("text"), answer.alias("answer")).distinct()
    blocks = max(1, -(-asked.count() // block))
    parts = []
    for b in range(blocks):
        rows = sorted(asked.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == b).collect(), key=str)
        lists, answers = _word_lists([r.text for r in rows]), _word_lists([r.answer for r in rows])
        chosen = [i for i, w in enumerate(lists) if len(w) >= fewest_words]
        if not chosen:
            continue
        terms = np.unique(np.concatenate([lists[i] for i in chosen]))
        n, total = _counts(texts, terms)
        limit = common * total + 20
        keep = n <= limit
        items = []
        for i in chosen:
            term = np.searchsorted(terms, lists[i])
            own, times = np.unique(term, return_counts=True)
            copies = (n[own] / times).min()  # no more whole copies than its rarest word allows
            rare = own[n[own] - copies * times <= limit]
            keep[rare] = True
            rarest = _rarest_of_pieces(term, n)
            if not any(keep[p].all() for p in rarest):
                keep[rarest[0]] = True
            wanted = answers[i] if answer_col else terms[np.concatenate([rare, *rarest])]
            items.append(_Item(rows[i].name, lists[i], frozenset(wanted.tolist())))
        terms, weights = terms[keep], np.log((total + 2) / (n[keep] + 1))
        probe = np.random.default_rng(seed).normal(size=(len(terms), min(width, len(terms)))).astype(np.float32)
        sketch = _sketch(texts, terms, probe)
        ends = np.cumsum([0, *(len(x.words) for x in items)])
        own = np.zeros_like(sketch)
        _sketch_rows(np.concatenate([x.words for x in items]), ends, _Terms(terms), probe, own)
        sketch += own * max(1.0, np.linalg.norm(sketch) / np.linalg.norm(own))  # the items weigh as much as the corpus
        parts.append(_search(texts, items, terms, latent_space(sketch, probe, weights), closeness, cover, answer_share))
    if not parts:
        parts = [texts.sparkSession.createDataFrame([], "doc_id long, item_id string, common_share double, answer_share double")]
    kind = benchmark.schema[item_col].dataType
    return reduce(DataFrame.union, parts).withColumn("item_id", F.col("item_id").cast(kind))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of ``benchmark`` found in any of the ``documents``."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Documents are told apart by a 64-bit hash of their text, since the text
    alone decides: rows without ``doc_id`` and rows that share one are judged
    each by itself.
    """
    text = F.xxhash64(docs["text"].cast("string"))
    found = find_benchmark_items(docs.select(text.alias("doc_id"), "text"), benchmark)
    leaked = stored(found.select(F.col("doc_id").alias("text_hash")).distinct(), "leaks")
    return docs.join(leaked, text == leaked.text_hash, "left_anti")
