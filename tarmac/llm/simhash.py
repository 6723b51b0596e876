"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is turned into a point: the number of set bits in each of its 32
two-bit segments. The Manhattan distance of two points is never more than the
number of differing bits, so fingerprints within the allowed distance lie close
together. The segments are dealt into blocks; two points at distance ``d`` agree
on all but at most ``d`` blocks, so the points are joined on grid cells made of
the other blocks, held to the Manhattan bound, and then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.tables import read_table, stored
from tarmac.llm.words import keyed_texts, slices, split_words

_ODD_BITS = 0x5555555555555555
#: The eight bits of a byte, each in a byte of its own.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def _shingle_digests(words, raw: bytes, size: int) -> bytes:
    """XXH64 (seed 42) of every run of ``size`` words joined by one space, by first word."""
    a, b = words.starts[: len(words.starts) - size + 1], words.ends[size - 1 :]
    lengths = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
    plain = b - a == lengths[size:] - lengths[:-size] + size - 1
    digest = xxhash.xxh64_digest
    out = [digest(raw[i:j], 42) for i, j in zip(a.tolist(), b.tolist())]
    for i in np.flatnonzero(~plain).tolist():  # more than one white-space character between words
        out[i] = digest(b" ".join(raw[a[i] : b[i]].split()), 42)
    return b"".join(out)


def _majority(digests: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The bits set in over half of each text's digests, as signed 64-bit numbers."""
    steps = -(-count // 255)
    text = np.repeat(np.arange(len(count)), steps)
    block = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
    at, end = first[text] + 255 * block, np.minimum(first[text] + 255 * (block + 1), (first + count)[text])
    edges = np.stack([at, end], axis=1).ravel()
    spread = np.concatenate([_SPREAD[digests], np.zeros((1, 8), np.uint64)])
    sums = np.add.reduceat(spread, edges, axis=0)[::2].view(np.uint8)
    total = np.zeros((len(count), 64), dtype=np.int64)
    np.add.at(total, text, sums)
    bits = total.reshape(-1, 8, 8) * 2 > count[:, None, None]
    return np.packbits(bits, axis=2, bitorder="little")[:, :, 0].copy().view(">i8")[:, 0].astype(np.int64)


def _fingerprints(column: pa.Array, size: int) -> np.ndarray:
    out = np.zeros(len(column), dtype=np.int64)
    for begin, _, data, offsets in slices(column):
        words = split_words(data, offsets, lower=True)
        raw, n = words.data.tobytes(), words.counts()
        raw = raw.translate(bytes.maketrans(b"\t\n\x0b\x0c\r", b"     "))
        full = np.flatnonzero(n >= size)
        if len(full):
            digests = np.frombuffer(_shingle_digests(words, raw, size), dtype=np.uint8).reshape(-1, 8)
            out[begin + full] = _majority(digests, words.first[full], n[full] - size + 1)
        for d in np.flatnonzero((n > 0) & (n < size)).tolist():
            whole = xxhash.xxh64_intdigest(b" ".join(raw[offsets[d] : offsets[d + 1]].split()), 42)
            out[begin + d] = np.uint64(whole).astype(np.int64)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long) of every document.

    A-Z are lower-cased; the features are all runs of ``shingle_words`` words,
    repeats included. A text of fewer words is one feature, a text without
    words (or null) has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = _fingerprints(batch.column(1), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    return keyed_texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, fingerprint long")


def _segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment, as the unary code 00, 01 or 11 in that segment."""
    odd, high = F.lit(_ODD_BITS), F.shiftrightunsigned(bits, 1)
    some, both = bits.bitwiseOR(high).bitwiseAND(odd), bits.bitwiseAND(high).bitwiseAND(odd)
    return some.bitwiseOR(F.shiftleft(both, 1))


def _manhattan(a: Column, b: Column) -> Column:
    """Sum over the segments of the difference of their counts: in unary codes, the bits that differ."""
    return F.bit_count(a.bitwiseXOR(b))


def _blocks(distance: int, points: int) -> int:
    """How many blocks to deal the 32 segments into, so that a cell holds few unrelated points.

    A segment's count carries 1.5 bits of information; cells use all blocks but ``distance``.
    """
    if distance == 0:
        return 1
    for n in range(distance + 1, 33):
        if 48 * (n - distance) / n >= np.log2(max(points, 2)) + 4:
            return n
    return 32


def _masks(distance: int, blocks: int) -> list[int]:
    """For each choice of blocks to compare, the mask of their segments."""
    own = [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(32), blocks)]
    masks = [sum(chosen) for chosen in combinations(own, blocks - distance)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints that differ in at most ``distance`` bits, each pair once."""
    points = prints.select("fingerprint").distinct().withColumn("counts", _segment_counts(F.col("fingerprint")))
    points = stored(points, "fingerprints")
    masks = _masks(distance, _blocks(distance, points.count()))
    cells = points.withColumn("mask", F.explode(F.array(*[F.lit(m) for m in masks]))).select(
        "fingerprint", "counts", "mask", F.col("counts").bitwiseAND(F.col("mask")).alias("cell")
    )
    a, b = cells.alias("a"), cells.alias("b")
    near = (F.col("a.fingerprint") < F.col("b.fingerprint")) & (
        _manhattan(F.col("a.counts"), F.col("b.counts")) <= distance
    )
    exact = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance
    same_cell = (F.col("a.mask") == F.col("b.mask")) & (F.col("a.cell") == F.col("b.cell"))
    return (
        a.join(b, same_cell & near & exact)
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` of the group. Exact copies
    share one fingerprint and are never paired. Texts without words share
    fingerprint 0 and are linked like any other. A repeated ``doc_id`` keeps
    its rows; an empty table gives an empty result; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    groups = connected_components(fingerprint_links(prints, distance))
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    owner = lowest.join(groups, lowest.fingerprint == groups.node, "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "low"
    )
    owner = stored(owner, "simhash-groups")
    smallest = owner.groupBy("root").agg(F.min("low").alias("component_id"))
    named = owner.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The documents that are the first (smallest ``doc_id``) of their near-duplicate group, all columns kept.

    Of a group in which no document has a ``doc_id``, one document stays.
    """
    groups = near_duplicates(docs, shingle_words, distance)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").select(docs.columns)
    key = "row_without_doc_id"
    unnamed = stored(docs.where("doc_id is null").withColumn(key, F.monotonically_increasing_id()), "unnamed-documents")
    if unnamed.isEmpty():
        return kept
    alone = groups.where("component_id is null").select("fingerprint").distinct()
    own = near_duplicates(unnamed, shingle_words, distance, id_col=key).where("doc_id = component_id").join(alone, "fingerprint", "left_semi")
    return kept.union(unnamed.join(own.select(F.col("doc_id").alias(key)), key, "left_semi").select(docs.columns))
