"""Token files: exact round trips against the tokenizer itself."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm.tables import read_table
from tarmac.llm.token_store import TextEncoder, default_tokenizer, read_document, read_tokens, store_documents, write_tokens

ODD = ["", " ", "  ", "   x", "a  b", "a   b ", "a \n b", "a\n\n  b\t c", "it's 's  'll", "é  ü  ", " x\x1c y", "a<|endoftext|> b", "<|endof", "日本 語\n", "\r\n \r\n", "x" * 200_000, "12 345!! %%% a.b"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, encoder = Tokenizer.from_file(path), TextEncoder(path, remembered=5)
    texts = ODD + [a + b for a in ODD[:15] for b in ODD[:15]]
    together = encoder.encode(texts)
    for text, codes in zip(texts, together, strict=True):
        want = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codes, "<u4").tolist() == want, repr(text[:50])
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == want, repr(text[:50])


def test_files_hold_every_document_in_order(spark, tmp_path):
    texts = {i * 7 - 20: t for i, t in enumerate(ODD)} | {5000: None}
    docs = spark.createDataFrame([(d, t, 1) for d, t in texts.items()], "doc_id long, text string, start int").repartition(3)
    write_tokens(docs, str(tmp_path / "t"), default_tokenizer())
    rows = sorted(read_tokens(spark, str(tmp_path / "t")).collect())
    plain, start = Tokenizer.from_file(default_tokenizer()), 0
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        want = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    first = spark.read.parquet(str(tmp_path / "t" / "manifest")).orderBy("first_id").first()
    assert read_document(str(tmp_path / "t"), first.file, -20).tolist() == [0]
    with pytest.raises(KeyError):
        read_document(str(tmp_path / "t"), first.file, -19)


def test_checksums_of_documents(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    got = {r.doc_id: r for r in store_documents(docs, default_tokenizer()).collect()}
    rows = docs.collect()
    codes = Tokenizer.from_file(default_tokenizer()).encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    for r, code in zip(rows, codes):
        assert got[r.doc_id].ids_crc32 == zlib.crc32(np.array([*code.ids, 0], "<u4").tobytes())


def test_empty_table_and_missing_ids(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c")], "doc_id long, text string")
    assert [r.doc_id for r in sorted(store_documents(df, default_tokenizer()).collect(), key=lambda r: r.start)] == [None, None, 1]
    assert store_documents(df.limit(0), default_tokenizer()).count() == 0
