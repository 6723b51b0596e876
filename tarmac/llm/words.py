"""Words of whole texts as numpy arrays, for use inside Arrow batches.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). Texts arrive
as UTF-8 bytes; no byte of a longer UTF-8 character is ASCII, so words can be
found on the bytes alone. Every word gets a 64-bit hash that depends only on its
bytes, computed for all words of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_BASE = 0x9E3779B97F4A7C15
_SPAN = 1 << 18
SLICE_BYTES = 4 << 20


def text_bytes(column: str = "text") -> Column:
    """The column as UTF-8 bytes, null read as the empty text."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as ``doc_id``) and the text's bytes (as ``body``)."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("body"))


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and its row offsets, without copying."""
    wide = pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``most`` bytes: first row, end row, bytes, offsets from 0."""
    if not len(column):
        return
    data, at = binary_parts(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + most, side="right")) - 1)
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _byte_powers() -> tuple[np.ndarray, np.ndarray]:
    return powers(_BYTE_BASE, _SPAN + 1), powers(pow(_BYTE_BASE, -1, 2**64), _SPAN + 1)


@dataclass
class Words:
    """Words of a slice of texts; ``first[d]:first[d + 1]`` are those of text ``d``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        up, down = _byte_powers()
        out = np.empty(len(self.starts), dtype=np.uint64)
        i = 0
        while i < len(out):
            base = self.starts[i]
            j = int(np.searchsorted(self.ends, base + _SPAN, side="right"))
            if j == i:  # one word longer than the span
                out[i] = xxhash.xxh64_intdigest(self.data[base : self.ends[i]].tobytes())
                i += 1
                continue
            part = self.data[base : self.ends[j - 1]]
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
            a, b = self.starts[i:j] - base, self.ends[i:j] - base
            out[i:j] = (sums[b] - sums[a]) * down[a]
            i = j
        return mix(out)

    def take(self, index: np.ndarray) -> pa.Array:
        """The bytes of the chosen words as an Arrow binary array."""
        a, n = self.starts[index], self.ends[index] - self.starts[index]
        offsets = np.zeros(len(index) + 1, dtype=np.int32)
        np.cumsum(n, out=offsets[1:])
        where = np.repeat(a - offsets[:-1], n) + np.arange(offsets[-1])
        return pa.Array.from_buffers(
            pa.binary(), len(index), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(self.data[where]))]
        )


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find the words of the texts ``data[offsets[d]:offsets[d + 1]]``; ``lower`` turns A-Z to a-z first."""
    if lower:
        data = LOWER[data]
    space = SPACE[data]
    cut = np.ones(len(data) + 1, dtype=bool)  # whether a word cannot go on across this position
    cut[1:] = False
    cut[offsets] = True
    before = cut[:-1].copy()
    before[1:] |= space[:-1]
    after = cut[1:]
    after[:-1] |= space[1:]
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def ngrams(h: np.ndarray, n: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A hash of each run of ``n`` hashes, by its start; shorter by n - 1 than ``h``."""
    m = max(0, len(h) - n + 1)
    out = np.zeros(m, dtype=np.uint64)
    for i in range(n):
        out = out * np.uint64(base) + h[i : i + m]
    return mix(out)
