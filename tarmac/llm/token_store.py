"""Token ids of whole documents in compressed binary files.

Documents are ordered by id and dealt into files. The ids of each document are
compressed on their own with one zstandard dictionary, trained on a sample of
such id arrays, so that a short document is small and can be read without its
neighbours. A file is laid out as::

    compressed documents | index | length of the index (8 bytes) | hash of the dictionary (8 bytes)

with the index holding, for each document, its id, the end of its bytes and its
number of tokens as three rows of 64-bit little-endian integers. Beside the files lie the
dictionary and a manifest table that names every finished file.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs as files
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.tables import read_table
from tarmac.llm.words import keyed_texts
from tarmac.workspace import new_work_dir

_NO_ID = -(2**63)
_MANIFEST = "file string, first_id long, documents long, tokens long, bytes long"


class TextEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of words seen before.

    A byte-level tokenizer never joins a space with the character before it,
    unless both are white space and white space or the end follows. So other
    texts can be cut before every space, and each different word of a group of
    texts is looked up or encoded once. Texts with such runs or with the
    tokenizer's special strings, and all texts of other kinds of tokenizers, are
    encoded whole. Beyond ``remembered`` words, only those of the texts at hand
    stay, so common words are never forgotten.
    """

    _RUN = re.compile(r"\s \s|\s \Z")

    def __init__(self, path: str, remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        plan = json.loads(self.tokenizer.to_str())
        kind = plan.get("pre_tokenizer") or {}
        self.by_word = kind.get("type") == "ByteLevel" and not kind.get("add_prefix_space") and kind.get("use_regex", True) and not plan.get("normalizer")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.remembered = remembered
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # how byte-level vocabularies write a space
        self.later: dict[str, bytes] = {}

    def _codes(self, texts: list[str]) -> list[bytes]:
        return [np.array(c.ids, dtype="<u4").tobytes() for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str], odd: list[bool], together: int = 50) -> None:
        """Encode the new ones of ``words`` as they are after a space: many in one text, cut at the tokens that begin with a space."""
        alone = [w for w, o in zip(words, odd) if o and w not in self.later]
        plain = [w for w, o in zip(words, odd) if not o and w not in self.later]
        if len(self.later) + len(alone) + len(plain) > self.remembered:
            self.later = {w: self.later[w] for w in words if w in self.later}
        self.later.update(zip(alone, self._codes([" " + w for w in alone])))
        groups = [plain[i : i + together] for i in range(0, len(plain), together)]
        for group, codes in zip(groups, self._codes([" " + " ".join(g) for g in groups])):
            cuts = (4 * np.flatnonzero(self.after_space[np.frombuffer(codes, dtype="<u4")])).tolist()
            self.later.update(zip(group, [codes[i:j] for i, j in zip(cuts, [*cuts[1:], len(codes)])], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_word or not texts:
            return self._codes(texts)
        parts = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        edges, coded = parts.offsets.to_numpy(), parts.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        odd = [not w or w != w.strip() for w in words]
        self._learn(words, odd)
        codes = pa.array(map(self.later.__getitem__, words), pa.large_binary()).take(coded.indices)
        _, ends, ids = codes.buffers()
        ends, ids = np.frombuffer(ends, dtype="<i8"), memoryview(ids or b"")
        suspect = np.add.reduceat(np.array(odd)[coded.indices.to_numpy()], edges[:-1], dtype=np.int64) > 0
        heads = self._codes([t.partition(" ")[0] for t in texts])
        out = []
        for k, text in enumerate(texts):
            if suspect[k] and self._RUN.search(text) or any(s in text for s in self.special):
                out += self._codes([text])
            else:
                out.append(heads[k] + ids[ends[edges[k] + 1] : ends[edges[k + 1]]])
        return out


def _encoded(encoder: TextEncoder, batch: pa.RecordBatch, together: int = 8 << 20) -> Iterator[tuple[int | None, bytes]]:
    """Id and token ids of every row of ``doc_id, body``, taking about ``together`` bytes of text at a time."""
    group = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64) // together
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    for i, j in zip(cuts, cuts[1:]):
        part = batch.slice(i, j - i)
        yield from zip(part.column(0).to_pylist(), encoder.encode([b.decode(errors="replace") for b in part.column(1).to_pylist()]))


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per process, so that the tasks of a worker share the words they have seen."""
    return TextEncoder(path)


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int = 0, sample: int = 1000, size: int = 64 << 10) -> bytes:
    """A zstandard dictionary for id arrays, from at most ``sample`` documents chosen by a hash of their id.

    Of a long document the dictionary sees up to 16 KB of ids. Too few samples
    to train on are used as they are; an empty table gives an empty dictionary.
    """
    texts = keyed_texts(docs).withColumn("by", F.xxhash64("doc_id")).orderBy("by", "doc_id").limit(sample).select("doc_id", "body")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            ids = [_narrow(codes, end_id)[: 16 << 10] for _, codes in _encoded(encoder, batch)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    samples = sorted(bytes(r.ids) for r in texts.mapInArrow(run, "ids binary").collect())
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size]


def _narrow(ids: bytes, end_id: int) -> bytes:
    """Ids and end id as stored: low halves of all ids, then the high halves unless all are zero."""
    wide = np.append(np.frombuffer(ids, dtype="<u4"), np.uint32(end_id)).astype("<u4")
    low, high = (wide & 0xFFFF).astype("<u2"), (wide >> 16).astype("<u2")
    return low.tobytes() + (high.tobytes() if high.any() else b"")


def _widen(stored: bytes, n: int) -> bytes:
    halves = np.frombuffer(stored, dtype="<u2")
    wide = halves[:n].astype("<u4")
    if len(halves) > n:
        wide |= halves[n:].astype("<u4") << np.uint32(16)
    return wide.tobytes()


def _open(folder: str) -> tuple[files.FileSystem, str]:
    return files.FileSystem.from_uri(folder)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write it, with ``end_id`` appended, into the new ``folder``.

    Files follow each other in ascending order of id (no id first; rows with
    equal ids in the order of their texts). Null and empty texts hold only the
    end id. A task that is run again writes a new file; the manifest names only
    files of tasks that succeeded. All executors must reach ``folder``.
    """
    texts = keyed_texts(docs, id_col, text_col)
    dictionary = train_dictionary(texts.select("doc_id", F.col("body").cast("string").alias("text")), tokenizer_path, end_id)
    store, base = _open(folder)
    store.create_dir(base, recursive=True)
    with store.open_output_stream(f"{base}/dictionary") as out:
        out.write(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        store, base = _open(folder)
        name, out, index, end = f"tokens-{uuid.uuid4().hex}.bin", None, [], 0
        for batch in batches:
            out = out or store.open_output_stream(f"{base}/{name}")
            for doc_id, ids in _encoded(encoder, batch):
                packed = packer.compress(_narrow(ids, end_id))
                out.write(packed)
                end += len(packed)
                index.append((_NO_ID if doc_id is None else doc_id, end, len(ids) // 4 + 1))
        if out is None:
            return
        table = np.array(index, dtype="<i8").reshape(-1, 3).T.tobytes()
        out.write(table + len(table).to_bytes(8, "little") + xxhash.xxh64_digest(dictionary))
        out.close()
        if index:
            row = {"file": name, "first_id": index[0][0], "documents": len(index), "tokens": sum(x[2] for x in index), "bytes": end}
            yield pa.RecordBatch.from_pylist([row])

    dealt = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "body")
    dealt.mapInArrow(run, _MANIFEST).write.parquet(f"{folder}/manifest")


def _unpacker(dictionary: bytes, expected: bytes) -> zstandard.ZstdDecompressor:
    if xxhash.xxh64_digest(dictionary) != expected:
        raise ValueError("the token file was written with another dictionary")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _index(source: pa.NativeFile) -> tuple[np.ndarray, bytes]:
    """The index of a token file (ids, ends, counts) and the hash of its dictionary."""
    total = source.size()
    source.seek(total - 16)
    length, mark = int.from_bytes(source.read(8), "little"), source.read(8)
    source.seek(total - 16 - length)
    return np.frombuffer(source.read(length), dtype="<i8").reshape(3, -1), mark


def read_document(folder: str, file: str, doc_id: int) -> np.ndarray:
    """The ids of one document of a file, reading only the index and its own bytes."""
    store, base = _open(folder)
    with store.open_input_stream(f"{base}/dictionary") as source:
        dictionary = source.read()
    with store.open_input_file(f"{base}/{file}") as source:
        (ids, ends, counts), mark = _index(source)
        k = int(np.searchsorted(ids, doc_id))
        if k == len(ids) or ids[k] != doc_id:
            raise KeyError(doc_id)
        start = int(ends[k - 1]) if k else 0
        source.seek(start)
        return np.frombuffer(_widen(_unpacker(dictionary, mark).decompress(source.read(int(ends[k]) - start)), int(counts[k])), dtype="<u4")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    shards = shards.repartition(max(1, manifest.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(f"{base}/dictionary") as source:
                    dictionary = source.read()
                with store.open_input_file(f"{base}/{row['file']}") as source:
                    (ids, ends, counts), mark = _index(source)
                    unpacker = _unpacker(dictionary, mark)
                    starts = row["start"] + np.cumsum(counts) - counts
                    source.seek(0)
                    for i in range(0, len(ids), 500):
                        part = slice(i, i + 500)
                        sizes = np.diff(ends[part], prepend=ends[i - 1] if i else 0)
                        codes = [_widen(unpacker.decompress(source.read(int(n))), int(c)) for n, c in zip(sizes, counts[part])]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[part], mask=ids[part] == _NO_ID), pa.array(starts[part]), pa.array(counts[part]), pa.array(codes, pa.binary())],
                            names=["doc_id", "start", "n_tokens", "ids"],
                        )

    return shards.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def store_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the token files of ``docs`` under the shared checkpoint folder and read them back, with a checksum of the ids."""
    folder = new_work_dir(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer_path)
    return read_tokens(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token files of all ``documents``; by default with the byte-level vocabulary of the folder in TOKENIZER_DIR."""
    return store_documents(read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer())


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
