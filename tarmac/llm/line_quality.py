"""Keep or reject documents by labelling their lines as content or boilerplate.

Two fixed rules reject short and repetitive texts. The others are judged by a
linear-chain conditional random field: Viterbi decoding labels every line that
has a word, and a document stays if enough of its words stand in content lines.
The field is fitted on a bounded sample of documents with a quality label, whose
lines all take the label of their document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import read_table
from tarmac.llm.words import Words, keyed_texts, mix, ngrams, slices, split_words

SYMBOLS = b"#*$%&|<>"
FEATURES = 11


def _packed(high: bytes, low: bytes) -> np.ndarray:
    """For each byte, a count of two kinds of characters in the halves of one number."""
    out = np.zeros(256, dtype=np.uint64)
    out[list(high)] += np.uint64(1 << 32)
    out[list(low)] += np.uint64(1)
    return out


_SYMBOL_UPPER = _packed(SYMBOLS, bytes(range(65, 91)))
_DIGIT_SHOUT = _packed(b"0123456789", b"!")
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def _sums(table: np.ndarray, data: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(table[data], out=total[1:])
    part = total[b] - total[a]
    return (part >> np.uint64(32)).astype(np.int64), (part & np.uint64(0xFFFFFFFF)).astype(np.int64)


@dataclass
class _Lines:
    """Statistics of the texts of a slice, and of their lines that have a word."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    first: np.ndarray
    words: np.ndarray
    features: np.ndarray


def _repeat_words(words: Words, doc: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Marks the words in three-word windows that occur twice or more in their text."""
    out = np.zeros(len(h), dtype=bool)
    if len(h) < 3:
        return out
    inside = np.flatnonzero(doc[:-2] == doc[2:])
    key = mix(ngrams(h, 3)[inside] + mix(doc[inside].astype(np.uint64)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    for i in range(3):
        out[inside[again] + i] = True
    return out


def _describe(data: np.ndarray, offsets: np.ndarray) -> _Lines:
    words = split_words(data, offsets)
    doc, h, texts = words.doc(), words.hashes(), len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    row = np.searchsorted(breaks, words.starts)
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (doc[1:] != doc[:-1])
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(row))[: len(head)]
    line_doc, n = doc[head], tail - head
    edge = np.concatenate(([-1], breaks, [len(data)]))
    a, b = np.maximum(edge[row[head]] + 1, offsets[line_doc]), np.minimum(edge[row[head] + 1], offsets[line_doc + 1])
    raw = data.tobytes()
    digest = xxhash.xxh64_intdigest
    key = np.array([digest(raw[i:j]) for i, j in zip(a.tolist(), b.tolist())], dtype=np.uint64)
    order = np.lexsort((np.arange(len(key)), key, line_doc))
    copy = np.zeros(len(key), dtype=bool)
    copy[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (line_doc[order[1:]] == line_doc[order[:-1]])

    symbols, upper = _sums(_SYMBOL_UPPER, data, a, b)
    digits, shouts = _sums(_DIGIT_SHOUT, data, a, b)
    repeats = _repeat_words(words, doc, h)
    total = lambda mark: np.add.reduceat(np.append(mark, 0).astype(np.int64), head)[: len(head)] if len(head) else head
    twice = np.zeros(len(h), dtype=bool)
    twice[1:] = (h[1:] == h[:-1]) & ~new[1:]
    size = words.ends - words.starts
    letters = np.maximum(total(size), 1)
    final = data[words.ends[tail - 1] - 1] if len(head) else np.zeros(0, np.uint8)
    features = np.stack(
        [
            np.ones(len(head)),
            np.log1p(n) / 4,
            np.minimum(symbols / n, 3),
            np.minimum(symbols > 0, 1),
            upper / letters,
            digits / letters,
            np.minimum(shouts / n, 2),
            total(twice) / n,
            total(repeats) / n,
            copy.astype(float),
            np.isin(final, list(b".?!")).astype(float),
        ],
        axis=1,
    )
    per_text = lambda values: np.bincount(line_doc, weights=values, minlength=texts).astype(np.int64)
    whole = _sums(_SYMBOL_UPPER, data, offsets[:-1], offsets[1:])[0]
    chars = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(~_CONTINUES[data], out=chars[1:])
    return _Lines(
        n_words=words.counts(),
        word_chars=np.bincount(doc, weights=chars[words.ends] - chars[words.starts], minlength=texts).astype(np.int64),
        n_symbols=whole,
        n_dup_lines=per_text(copy),
        n_repeat_words=np.bincount(doc, weights=repeats, minlength=texts).astype(np.int64),
        first=np.searchsorted(line_doc, np.arange(texts + 1)),
        words=n,
        features=features,
    )


@dataclass
class LineField:
    """A linear-chain conditional random field over two labels: 0 boilerplate, 1 content."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest labels of the lines of every text, by Viterbi over all texts side by side."""
        score = features @ self.weights
        lines = np.diff(first)
        order = np.argsort(-lines, kind="stable")
        begin, lines = first[:-1][order], lines[order]
        back, best = np.zeros((len(features), 2), dtype=np.int8), np.zeros((len(order), 2))
        for t in range(int(lines.max(initial=0))):
            live = int(np.searchsorted(-lines, -t, side="left"))
            at = begin[:live] + t
            if t:
                paths = best[:live, :, None] + self.moves
                back[at] = paths.argmax(axis=1)
                best[:live] = paths.max(axis=1)
            best[:live] += score[at]
        out, label = np.zeros(len(features), dtype=np.int8), best.argmax(axis=1)
        for t in range(int(lines.max(initial=0)) - 1, -1, -1):
            live = int(np.searchsorted(-lines, -t, side="left"))
            at = begin[:live] + t
            out[at] = label[:live]
            label[:live] = back[at, label[:live]]
        return out


def fit_field(features: list[np.ndarray], labels: list[int], rounds: int = 150, stretch: int = 40) -> LineField:
    """Maximise the regularised likelihood of one label per text by gradient ascent.

    Long texts are cut into stretches of lines for fitting only. Without both
    labels in the sample, every line counts as content.
    """
    parts = [(f[i : i + stretch], y) for f, y in zip(features, labels) for i in range(0, len(f), stretch)]
    if len({y for _, y in parts}) < 2:
        return LineField(np.stack([np.zeros(FEATURES), np.eye(FEATURES)[0]], axis=1), np.zeros((2, 2)))
    n, steps = len(parts), max(len(f) for f, _ in parts)
    x, live = np.zeros((steps, n, FEATURES)), np.zeros((steps, n), dtype=bool)
    for i, (f, _) in enumerate(parts):
        x[: len(f), i], live[: len(f), i] = f, True
    y = np.array([y for _, y in parts])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    gold = np.eye(2)[y]
    w = np.zeros((FEATURES * 2 + 4))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        weights, moves = w[:-4].reshape(FEATURES, 2), w[-4:].reshape(2, 2)
        emit = x @ weights
        ahead, behind = np.zeros((steps, n, 2)), np.zeros((steps, n, 2))
        ahead[0] = emit[0]
        for t in range(1, steps):
            ahead[t] = np.where(live[t][:, None], np.logaddexp.reduce(ahead[t - 1][:, :, None] + moves, axis=1) + emit[t], ahead[t - 1])
        for t in range(steps - 2, -1, -1):
            near = np.logaddexp.reduce(moves + (emit[t + 1] + behind[t + 1])[:, None, :], axis=2)
            behind[t] = np.where(live[t + 1][:, None], near, 0)
        norm = np.logaddexp.reduce(ahead[-1], axis=1)
        node = np.exp(ahead + behind - norm[None, :, None]) * live[:, :, None]
        pair = np.exp(ahead[:-1, :, :, None] + moves + (emit + behind)[1:, :, None, :] - norm[None, :, None, None])
        pair *= live[1:, :, None, None]
        scale = (share / live.sum(axis=0))[None, :, None]
        slope = np.einsum("tnf,tnk->fk", x, (gold * live[:, :, None] - node) * scale)
        gold_pair = (gold[:, :, None] * gold[:, None, :])[None] * live[1:, :, None, None]
        turn = ((gold_pair - pair) * scale[..., None]).sum(axis=(0, 1))
        g = np.concatenate([slope.ravel(), turn.ravel()]) - 1e-3 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = w + 0.15 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LineField(w[:-4].reshape(FEATURES, 2), w[-4:].reshape(2, 2))


def train_line_field(docs: DataFrame, labels: DataFrame, sample: int = 1000) -> LineField:
    """Fit the field on at most ``sample`` labelled documents of each quality, chosen by a hash of their id.

    Only the line features of the sample come to the driver.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    texts = keyed_texts(docs).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("quality", "body")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(1)):
                lines = _describe(data, offsets)
                rows = [lines.features[a:b].astype(np.float32).tobytes() for a, b in zip(lines.first, lines.first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), pa.array(rows, pa.binary())], ["quality", "lines"])

    rows = texts.mapInArrow(run, "quality int, lines binary").orderBy("quality", F.xxhash64("lines")).collect()
    rows = [r for r in rows if r.lines]
    return fit_field([np.frombuffer(r.lines, np.float32).reshape(-1, FEATURES).astype(float) for r in rows], [r.quality for r in rows])


def _judge(data: np.ndarray, offsets: np.ndarray, field: LineField, content_share: float = 0.5, fewest_words: int = 50) -> list[np.ndarray]:
    """The columns of :func:`judge_documents` after the id."""
    x = _describe(data, offsets)
    label = field.decode(x.features, x.first)
    good = np.concatenate(([0], np.cumsum(x.words * label)))
    good = good[x.first[1:]] - good[x.first[:-1]]
    failed = (x.n_words < fewest_words) | (100 * x.n_repeat_words > 50 * x.n_words)
    kept = ~failed & (good >= content_share * x.n_words)
    return [x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words, failed, good, kept]


def judge_documents(
    docs: DataFrame,
    field: LineField,
    content_share: float = 0.5,
    fewest_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Statistics and verdict of every document.

    Returns one row per document: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, content_words, kept``. Texts with
    fewer than ``fewest_words`` words, or with over half of their words in
    repeated three-word windows, fail without a look at the lines; null and
    empty texts are among them. The rest stay if at least ``content_share`` of
    their words stand in lines labelled content. Rows may repeat; other columns
    are ignored.
    """
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, content_words long, kept boolean"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(1)):
                columns = _judge(data, offsets, field, content_share, fewest_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), *map(pa.array, columns)],
                    names=[c.split()[0] for c in schema.split(", ")],
                )

    return keyed_texts(docs, id_col, text_col).mapInArrow(run, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of all ``documents``, learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    return judge_documents(docs, train_line_field(docs, read_table(spark, data_dir, "labels")))


def keep_good_documents(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` would keep, with all their columns, in one pass without a shuffle."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).cast(pa.string()).cast(pa.binary()).fill_null(b"")
            kept = [_judge(data, offsets, field)[-1] for _, _, data, offsets in slices(texts)]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)
