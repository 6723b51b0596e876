"""Personal data in whole texts: fixed patterns, and more spans from a segment model.

Four patterns find plain e-mail addresses, IP addresses, card and phone numbers;
their spans always stay. A semi-Markov conditional random field then looks at the
words around digits, at-signs and spelled-out addresses ("at ... dot"). It scores
whole candidate spans, such as a number written in several groups, and dynamic
programming over spans of bounded length chooses boundaries and kinds together.
Words far from all of these cannot be part of a span, so they split the text into
short stretches without changing the best choice.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import read_table
from tarmac.llm.words import keyed_texts

KINDS = ("email", "ip", "card", "phone", "secret")
#: Most words of a span, and most characters of a span of several words.
LONGEST, WIDEST = 6, 200

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]+")
_SPELLED_AT = re.compile(r"(?<=[\s\[(])at[\])]?(?=\s+[\w.-]+\s+[\[(]?dot\b)", re.I)
_WORD = re.compile(r"[^ \t-\r]+")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, kind by kind, each from left to right."""
    out: list[Span] = []
    end, low, at = 0, 0, text.find("@")
    while at >= 0:
        start = len(text[low:at].rstrip(_LOCAL)) + low
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            out.append(("email", start, end))
        low = max(at + 1, end)  # no local part reaches beyond an at-sign
        at = text.find("@", low)
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


_EDGE = "\"'.,;:!?[]{}<>|%&*$#= \t\n\x0b\x0c\r"
_MAIL = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+")
_SPOKEN = re.compile(r"[\w.%+-]+ [\[(]?at[\])]? [\w-]+(?: [\[(]?dot[\])]? \w+)+", re.I)
_NUMBER = re.compile(r"[+(]?[\d() ./-]+")
_GROUPS = re.compile(r"(?:\+?\d{1,3}[ .-])?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]?\d{3,4}")
_FOUR_BYTES = re.compile(r"(?:(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}(?<!\.)")
_QUADS = re.compile(r"\d{4}([ -]?)\d{4}(?:\1\d{4}){1,2}(?:\1\d{1,3})?")
_DATE = re.compile(r"\d{4}-\d\d-\d\d|\d{1,2}[./]\d{1,2}[./]\d{2,4}")
_KEY = re.compile(r"(?=[^\d]*\d)(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9_+/=-]{20,}")
#: Words that often stand before a secret, a phone number or a card number.
_BEFORE = (
    re.compile(r"token|secret|key|passw|pwd|bearer|credential", re.I),
    re.compile(r"tel|phone|call|mobile|fax|whatsapp", re.I),
    re.compile(r"card|visa|mastercard|amex|credit", re.I),
)
FEATURES = 24
#: Features of which an e-mail address has at least one: an at-sign, or the form of a spelled-out address.
_ADDRESS = (3, 5)


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation at its edges and without a lone bracket."""
    part = text[start:end]
    start += len(part) - len(part.lstrip(_EDGE))
    end = start + len(part.strip(_EDGE))
    if text[start:end].endswith(")") and "(" not in text[start:end]:
        end -= 1
    return start, end


def _span_features(text: str, before: str, words: int) -> list[float]:
    """What the model knows of a candidate span: its whole form, and the words before it."""
    d = _digits(text)
    n = len(d)
    plain = _NUMBER.fullmatch(text) is not None and n > 0
    flags = [
        True, words == 1, words > 3, "@" in text, _MAIL.fullmatch(text) is not None, _SPOKEN.fullmatch(text) is not None,
        n == 0, 0 < n < 7, 7 <= n < 9, 9 <= n < 13, 13 <= n < 20, n >= 20,
        13 <= n < 20 and plain and luhn(d), _FOUR_BYTES.fullmatch(text) is not None,
        plain, text[:1] in "+(", _GROUPS.fullmatch(text) is not None, _QUADS.fullmatch(text) is not None,
        _DATE.fullmatch(text) is not None, _KEY.fullmatch(text) is not None, not plain and "@" not in text and words > 1,
        *(p.search(before) is not None for p in _BEFORE),
    ]
    return [float(f) for f in flags]


@dataclass
class SpanField:
    """A semi-Markov conditional random field; label 0 is a word outside of any span."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, text: str, words: list[tuple[int, int]]) -> np.ndarray:
        """Score of every candidate by first word, number of words less one, and label."""
        known = features(text, words)
        out = known @ self.weights
        out[:, 1:, 0] = -np.inf
        out[..., 1][known[..., _ADDRESS].sum(axis=-1) == 0] = -np.inf
        for i in range(len(words)):
            for k in range(LONGEST):
                if i + k >= len(words) or k and words[i + k][1] - words[i][0] > WIDEST:
                    out[i, k] = -np.inf
        return out

    def best(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The likeliest division of the words: first word, end word and label of its spans."""
        score, n = self.scores(text, words), len(words)
        best = np.full((n + 1, len(self.moves)), -np.inf)
        best[0, 0] = 0
        back = np.zeros((n + 1, len(self.moves), 2), dtype=np.int64)
        for j in range(1, n + 1):
            size = min(LONGEST, j)
            ways = np.stack([(best[j - k, :, None] + self.moves) + score[j - k, k - 1] for k in range(1, size + 1)])
            flat = ways.reshape(-1, len(self.moves))
            pick = flat.argmax(axis=0)
            best[j] = flat[pick, np.arange(len(self.moves))]
            back[j] = np.stack([pick // len(self.moves) + 1, pick % len(self.moves)], axis=1)
        out, j, label = [], n, int(best[n].argmax())
        while j > 0:
            size, before = back[j, label]
            if label:
                out.append((j - int(size), j, label))
            j, label = j - int(size), int(before)
        return out[::-1]


def features(text: str, words: list[tuple[int, int]]) -> np.ndarray:
    """Features of every candidate of a stretch, by first word and number of words less one."""
    out = np.zeros((len(words), LONGEST, FEATURES))
    for i, (start, _) in enumerate(words):
        before = text[words[max(0, i - 2)][0] : start]
        for k in range(min(LONGEST, len(words) - i)):
            if k and words[i + k][1] - start > WIDEST:
                break
            a, b = _trim(text, start, words[i + k][1])
            out[i, k] = _span_features(text[a:b], before, k + 1)
    return out


def _example(r: random.Random) -> tuple[str, list[tuple[int, int]], list[tuple[int, int, int]]]:
    """A made-up line with spans of all kinds and with harmless numbers, for training."""
    digits = lambda n: "".join(r.choices("0123456789", k=n))
    word = lambda: "".join(r.choices("abcdefghijklmnoprstuvwz", k=r.randint(1, 9)))

    def card() -> str:
        d = digits(15)
        d += next(c for c in "0123456789" if luhn(d + c))
        return r.choice(["", " ", "-"]).join(d[i : i + 4] for i in range(0, 16, 4))

    def unlucky() -> str:
        d = digits(16)
        return d if not luhn(d) else digits(5)

    kinds = [
        lambda: r.choice([f"{word()}.{digits(2)}@{word()}.com", f"{word()} at {word()} dot com", f"{word()} [at] {word()} [dot] org"]),
        lambda: ".".join(str(r.randint(0, 255)) for _ in range(4)),
        card,
        lambda: r.choice([f"+{r.randint(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}"]),
        lambda: "".join(r.choices("0123456789abcdef", k=r.choice([32, 40, 64]))),
    ]
    harmless = [lambda: digits(r.randint(1, 6)), unlucky, lambda: f"{digits(2)}.{digits(2)}", lambda: f"20{digits(2)}-0{r.randint(1, 9)}-1{r.randint(0, 9)}", lambda: digits(9), lambda: f"{digits(1)}.{digits(1)}.{digits(1)}", lambda: f"@{word()}", lambda: f"{word()} | {word()}"]
    cues = {3: ["card", "visa:"], 4: ["phone", "call", "tel."], 5: ['token =', "key:", "password"]}
    parts, gold = [], []
    for _ in range(r.randint(2, 5)):
        parts += [word() for _ in range(r.randint(0, 3))]
        kind = r.randint(0, 5)
        if not kind:
            parts += (r.choice(harmless)() + r.choice(["", ".", ",", "!!"])).split(" ")
            continue
        if kind == 5 or r.random() < 0.3:
            parts += r.choice(cues.get(kind, ["see"])).split()
        own = (kinds[kind - 1]() + r.choice(["", "", ".", ",", "***"])).split(" ")
        gold.append((len(parts), len(parts) + len(own), kind))
        parts += own
    text = " ".join(parts)
    return text, [m.span() for m in _WORD.finditer(text)], gold


def train_span_field(examples: int = 300, passes: int = 8, seed: int = 0) -> SpanField:
    """Maximise the likelihood of the right division of made-up lines, by stochastic gradient ascent."""
    r, k = random.Random(seed), len(KINDS) + 1
    field = SpanField(np.zeros((FEATURES, k)), np.zeros((k, k)))
    lines = [(*x, features(x[0], x[1])) for x in (_example(r) for _ in range(examples))]
    square, square_moves = np.full_like(field.weights, 1e-2), np.full_like(field.moves, 1e-2)
    for _ in range(passes):
        r.shuffle(lines)
        for text, words, gold, x in lines:
            score, n = field.scores(text, words), len(words)
            ahead, behind = np.full((n + 1, k), -np.inf), np.full((n + 1, k), -np.inf)
            ahead[0, 0], behind[n] = 0, 0
            for j in range(1, n + 1):
                ways = [np.logaddexp.reduce(ahead[j - s, :, None] + field.moves, axis=0) + score[j - s, s - 1] for s in range(1, min(LONGEST, j) + 1)]
                ahead[j] = np.logaddexp.reduce(ways, axis=0)
            for j in range(n - 1, -1, -1):
                ways = [np.logaddexp.reduce(field.moves + (score[j, s - 1] + behind[j + s])[None], axis=1) for s in range(1, min(LONGEST, n - j) + 1)]
                behind[j] = np.logaddexp.reduce(ways, axis=0)
            total = np.logaddexp.reduce(ahead[n])
            slope, turn = np.zeros((n, LONGEST, k)), np.zeros((k, k))
            for j in range(n):
                for s in range(1, min(LONGEST, n - j) + 1):
                    share = np.exp(ahead[j, :, None] + field.moves + (score[j, s - 1] + behind[j + s])[None] - total)
                    slope[j, s - 1] -= share.sum(axis=0)
                    turn -= share
            spans, j, last = {a: (b, label) for a, b, label in gold}, 0, 0
            while j < n:
                end, label = spans.get(j, (j + 1, 0))
                slope[j, end - j - 1, label] += 1
                turn[last, label] += 1
                j, last = end, label
            g = np.einsum("ijf,ijk->fk", x, slope) - 1e-3 * field.weights
            square += g * g
            square_moves += turn * turn
            field.weights += 0.4 * g / np.sqrt(square)
            field.moves += 0.2 * turn / np.sqrt(square_moves)
    return field


def model_spans(text: str, field: SpanField) -> list[Span]:
    """Spans that the segment model finds near digits, at-signs and spelled-out addresses."""
    hints = [m.start() for hint in (_HINT, _SPELLED_AT) for m in hint.finditer(text)]
    if not hints:
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    starts = [a for a, _ in words]
    near = sorted({bisect_right(starts, h) - 1 for h in hints})
    out, i = [], 0
    while i < len(near):
        j = i
        while j + 1 < len(near) and near[j + 1] - near[j] <= 2 * LONGEST:
            j += 1
        stretch = words[max(0, near[i] - LONGEST) : near[j] + LONGEST + 1]
        for a, b, label in field.best(text, stretch):
            start, end = _trim(text, stretch[a][0], stretch[b - 1][1])
            if start < end:
                out.append((KINDS[label - 1], start, end))
        i = j + 1
    return out


def find_personal_data(docs: DataFrame, field: SpanField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns one row per document: ``doc_id, base`` (matches of the patterns) and
    ``spans`` (those and the model's, which give way where they overlap a
    match). Both are arrays of ``kind, start, end`` in characters, end
    exclusive, by kind as in ``KINDS`` and then start. Null and empty texts
    have none. Rows may repeat; other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    rank = {k: i for i, k in enumerate(KINDS)}
    listed = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: (rank[s[0]], s[1]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans = [], []
            for body in batch.column(1):
                text = body.as_py().decode(errors="replace")
                own = pattern_spans(text)
                taken = sorted((a, b) for _, a, b in own)
                ends = np.maximum.accumulate([0, *(b for _, b in taken)])
                more = [s for s in model_spans(text, field) if ends[bisect_right(taken, (s[2] - 1, len(text) + 1))] <= s[1]]
                base.append(listed(own))
                spans.append(listed(own + more))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, pa.list_(span)), pa.array(spans, pa.list_(span))], ["doc_id", "base", "spans"])

    kind = "array<struct<kind:string,start:long,end:long>>"
    return keyed_texts(docs, id_col, text_col).mapInArrow(run, f"doc_id long, base {kind}, spans {kind}")


def _joined(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all ``documents``: matches per kind, a digest of the matches, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), train_span_field())
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(_joined("base").cast("binary"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
