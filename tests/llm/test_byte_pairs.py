"""Byte-pair encoding against the tiktoken library itself."""

import hashlib
import os
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from sensorflow.llm import byte_pairs
from sensorflow.llm.byte_pairs import WORD_PATTERN, WordEncoder, decoded, document_byte_pairs, encode_texts, load_ranks, merge_word

BITS = ["a", "B", " ", "  ", "\n", "\n\n", "\t", "é", "ß", "İ", "\xa0", "　", "\x1c", "\x85", ".", "!", "'s", "'", "<|endoftext|>", "12", "½", "中文", "́", "|", "\U0001f600", "\r\n", "\x00", "ing", "tion", " the"]


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(encoder, text):
    ids = encoder.encode(text)
    return [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)]


def test_odd_texts_in_stretches_of_any_length(ranks, library, monkeypatch):
    random.seed(2)
    encoder = WordEncoder(ranks)
    for i in range(10_000):
        monkeypatch.setattr(byte_pairs, "STRETCH_CHARS", i % 20 + 1)
        text = "".join(random.choices(BITS, k=random.randint(0, 30)))
        assert encode(encoder, text) == library.encode_ordinary(text), text


def test_very_long_words(ranks, library):
    random.seed(3)
    for word in ("a" * 30_000, "".join(random.choices("acgt", k=30_000)), "=" * 9_999):
        assert merge_word(word.encode(), ranks) == library.encode_ordinary(word)


def test_every_row_comes_back(docs, rows, no_docs, ranks, library):
    got = encode_texts(docs, ranks)
    assert Counter((r.doc_id, tuple(r.ids)) for r in got.collect()) == Counter((d, tuple(library.encode_ordinary(t or ""))) for d, t, *_ in rows)
    texts = got.select("doc_id", decoded(F.col("ids"), ranks).alias("text")).collect()
    assert Counter((r.doc_id, bytes(r.text)) for r in texts) == Counter((d, (t or "").encode()) for d, t, *_ in rows)
    assert encode_texts(no_docs, ranks).count() == 0


def test_check_sums_of_stored_documents(spark, odd, library):
    def sha(data):
        return hashlib.sha256(data).hexdigest()

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in document_byte_pairs(spark, odd).collect()}
    ids = {d: library.encode_ordinary(t) for d, t in texts.items()}
    assert got == {d: (len(ids[d]), sha(" ".join(map(str, ids[d])).encode()), sha(t.encode())) for d, t in texts.items()}
