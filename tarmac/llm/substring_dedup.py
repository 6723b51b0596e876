"""Remove passages that repeat earlier text, word for word.

Seed and extend. Seeds are short runs of words chosen by winnowing, so that
equal windows hold the same seeds at the same places. A seed is extended in both
directions as far as any window around it can reach. Seeds whose whole extension
is equal are settled at once: all but the earliest lie inside a repeat. Only
where a repeat begins or ends do extensions differ; there the windows around the
seed are compared one by one. Overlapping matches join into maximal repeats.

No pairs of copies are made: the work grows with the text, not with the square
of the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import read_table, stored
from tarmac.llm.words import Words, keyed_texts, mix, ngrams, powers, slices, split_words

_WORD_BASE = 0xBF58476D1CE4E5B9
_MATCH = "first long, second long, doc_id long, at int, length int"


def _seeds(h: np.ndarray, words: Words, window: int, seed: int) -> np.ndarray:
    """Winnowing: the run of ``seed`` words with the smallest hash (the last of equals) of every window."""
    m = len(h) - window + 1
    if m <= 0:
        return np.zeros(0, dtype=np.int64)
    g, span, width = ngrams(h, seed), window - seed + 1, 1
    best = np.arange(len(g))

    def lower(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(g[b] <= g[a], b, a)

    while width < span:
        step = min(width, span - width)
        best = lower(best[: len(best) - step], best[step:])
        width += step
    doc, chosen = words.doc(), np.zeros(len(g), dtype=bool)
    chosen[best[doc[:m] == doc[window - 1 :]]] = True
    return np.flatnonzero(chosen)


class _Runs:
    """Hashes of any run of words of a slice, from sums over all words before."""

    def __init__(self, h: np.ndarray):
        self.down = powers(pow(_WORD_BASE, -1, 2**64), len(h) + 1)
        self.sums = np.zeros(len(h) + 1, dtype=np.uint64)
        np.cumsum(h * powers(_WORD_BASE, len(h) + 1)[:-1], out=self.sums[1:])

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.sums[b] - self.sums[a]) * self.down[a]


def _later(first: np.ndarray, second: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Marks the rows for which an equal key occurs earlier (smaller document, then position) in the same slice."""
    order = np.lexsort((at, doc, second, first))
    f, s, d, p = first[order], second[order], doc[order], at[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (f[1:] != f[:-1]) | (s[1:] != s[:-1])
    head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    out = np.empty(len(order), dtype=bool)
    out[order] = (d != d[head]) | (p != p[head])
    return out


def _rows(first, second, doc, at, length, known) -> pa.RecordBatch:
    """Matches for the shuffle. Copies already ``known`` get keys of their own, so that common text does not meet in one task."""
    lone = mix(at.astype(np.uint64) + mix(doc.astype(np.uint64)))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.where(known, lone, first).view(np.int64)),
            pa.array(np.where(known, ~lone, second).view(np.int64)),
            pa.array(doc),
            pa.array(at.astype(np.int32)),
            pa.array(np.where(known, length, 0).astype(np.int32)),
        ],
        names=["first", "second", "doc_id", "at", "length"],
    )


def _joined(doc: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping runs of one document; the runs come in ascending order."""
    if not len(a):
        return doc, a, b
    new = np.ones(len(a), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (a[1:] > b[:-1])
    head = np.flatnonzero(new)
    return doc[head], a[head], b[np.append(head[1:], len(a)) - 1]


def _seed_matches(docs: DataFrame, window: int, seed: int) -> DataFrame:
    reach = window - seed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for begin, _, data, offsets in slices(batch.column(1)):
                words = split_words(data, offsets)
                h = words.hashes()
                p = _seeds(h, words, window, seed)
                if not len(p):
                    continue
                text = np.searchsorted(words.first, p, side="right") - 1
                a = np.maximum(words.first[text], p - reach)
                b = np.minimum(words.first[text + 1], p + window)
                runs = _Runs(h)
                around = mix(runs.of(a, b) + mix(((p - a) * 2 * window + (b - a)).astype(np.uint64)))
                inner, doc, at = mix(runs.of(p, p + seed)), ids[begin + text], p - words.first[text]
                known = _later(inner, around, doc, at)
                zero = np.zeros(len(p), dtype=np.int64)
                yield _rows(inner[~known], around[~known], doc[~known], at[~known], zero[~known], known[~known])
                t, a, b = _joined(text[known], a[known], b[known])
                yield _rows(a.view(np.uint64), a.view(np.uint64), ids[begin + t], a - words.first[t], b - a, np.ones(len(a), dtype=bool))

    return docs.mapInArrow(run, _MATCH)


def _window_matches(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """The windows around the seeds listed in ``at`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            marks = batch.column(2)
            ends = marks.offsets.to_numpy().astype(np.int64)
            places = marks.values.to_numpy(zero_copy_only=False).astype(np.int64)
            for begin, end, data, offsets in slices(batch.column(1)):
                words = split_words(data, offsets)
                text = np.repeat(np.arange(end - begin), np.diff(ends[begin : end + 1]))
                p = words.first[text] + places[ends[begin] : ends[end]]
                change = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(change, np.maximum(words.first[text], p + seed - window), 1)
                np.add.at(change, np.minimum(words.first[text + 1] - window, p) + 1, -1)
                s = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                if not len(s):
                    continue
                h = words.hashes()
                text = np.searchsorted(words.first, s, side="right") - 1
                one, two = mix(_Runs(h).of(s, s + window)), mix(_Runs(mix(h)).of(s, s + window))
                doc, at = ids[begin + text], s - words.first[text]
                known = _later(one, two, doc, at)
                yield _rows(one, two, doc, at, np.full(len(s), window), known)

    return docs.mapInArrow(run, _MATCH)


def repeated_spans(texts: DataFrame, window: int = 20, seed: int = 6) -> DataFrame:
    """Spans of words (``doc_id, at, length``) covered by windows that also start earlier.

    Spans of a document may overlap and reach beyond its ends. ``texts`` has
    ``doc_id`` and ``body`` (UTF-8 bytes).
    """
    texts = texts.where("doc_id is not null")
    order = ["first", "second", "doc_id", "at"]
    dealt = _seed_matches(texts, window, seed).repartition("first").sortWithinPartitions(*order)
    same_seed, same_text = Window.partitionBy("first"), Window.partitionBy("first", "second").orderBy("doc_id", "at")
    ranked = (
        dealt.withColumn("other", F.min("second").over(same_seed) != F.max("second").over(same_seed))
        .withColumn("rank", F.rank().over(same_text))
        .where("length > 0 or rank > 1 or other")
        .select("doc_id", "at", "length", (F.col("rank") > 1).alias("later"))
    )
    found = stored(ranked, "repeats")
    settled = found.where("length > 0 or later").select(
        "doc_id",
        F.when(F.col("length") > 0, F.col("at")).otherwise(F.col("at") + (seed - window)).alias("at"),
        F.when(F.col("length") > 0, F.col("length")).otherwise(2 * window - seed).alias("length"),
    )
    edges = found.where("length = 0 and not later").groupBy("doc_id").agg(F.collect_list("at").alias("at"))
    near = _window_matches(texts.join(edges, "doc_id").select("doc_id", "body", "at"), window, seed)
    rest = near.withColumn("rank", F.rank().over(same_text)).where("length > 0 or rank > 1")
    return settled.union(rest.select("doc_id", "at", F.lit(window).alias("length")))


def remove_repeats(
    docs: DataFrame, window: int = 20, seed: int = 6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Take out every word covered by a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one; windows are judged on the whole input. Returns one row per document:
    ``doc_id, n_words, n_removed, kept_text`` (the other words, joined by one
    space). Texts shorter than the window, empty and null texts lose nothing.
    Repeated rows are one document and keep their rows; different texts need
    different ids, and rows without an id are returned whole. Other columns
    are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    spans = repeated_spans(texts, window, seed)
    code = F.shiftleft((F.col("at") + window).cast("long"), 32) + F.col("length")
    marked = texts.join(spans.groupBy("doc_id").agg(F.collect_list(code).alias("spans")), "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, marks = batch.column(1), batch.column(2)
            for begin, end, data, offsets in slices(bodies):
                raw, n_words, n_removed, kept = data.tobytes(), [], [], []
                for d in range(end - begin):
                    own = raw[offsets[d] : offsets[d + 1]].split()
                    n, gone = len(own), 0
                    if marks[begin + d].is_valid:
                        codes = marks[begin + d].values.to_numpy(zero_copy_only=False)
                        a = np.clip((codes >> 32) - window, 0, n)
                        b = np.clip((codes >> 32) - window + (codes & 0xFFFFFFFF), 0, n)
                        keep = np.cumsum(np.bincount(a, minlength=n + 1) - np.bincount(b, minlength=n + 1))[:n] == 0
                        own = list(compress(own, keep.tolist()))
                        gone = n - len(own)
                    n_words.append(n)
                    n_removed.append(gone)
                    kept.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(begin, end - begin),
                        pa.array(n_words, pa.int64()),
                        pa.array(n_removed, pa.int64()),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return marked.select("doc_id", "body", "spans").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def document_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` without repeated windows of 20 words, as counts and a digest of the text."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
