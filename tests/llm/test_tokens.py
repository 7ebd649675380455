"""Token jobs against the tokenizers library itself."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sensorflow.llm.elias_fano import EliasFano
from sensorflow.llm.packing import best_fit_runs, pack, training_sequences
from sensorflow.llm.token_counts import count_tokens, encode_in_chunks
from sensorflow.llm.token_files import TokenFile, open_storage, read_token_files, write_token_files
from sensorflow.llm.tokens import TextEncoder, load_tokenizer_json

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
BITS = ["a", "B", " ", "  ", "\n", "\n\n", "\t", "é", "ß", "İ", "Σ", "\xa0", "　", " ", "\x1c", ".", "!", ",", "'s", "'", "<|endoftext|>", "12", "½", "中", "́", "|", "\U0001f600", "\r\n", "\x00"]


def ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def crc(values):
    return zlib.crc32(np.array(values, "<u4").tobytes())


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_encoder_equals_the_library_on_odd_text(path):
    random.seed(1)
    texts = ["".join(random.choices(BITS, k=random.randint(0, 14))) for _ in range(5_000)]
    encoder = TextEncoder(load_tokenizer_json(path))
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    got = [flat[a:b].tolist() for _, flat, at in encoder.encode(pa.array(texts)) for a, b in zip(at, at[1:])]
    assert got == want
    assert encoder.counts(pa.array(texts)).tolist() == [len(w) for w in want]


def test_chunks_join_to_the_whole(prose):
    tokenizer = Tokenizer.from_file(BYTES)
    for text in (prose(5, 900), "x" * 900 + " " + prose(6, 300), "y" * 3_000, "a  b\n\n c <|endoftext|> d " * 90):
        for chunk, overlap in ((64, 8), (500, 20)):
            assert sum(encode_in_chunks(tokenizer, text, chunk, overlap), []) == ids(BYTES, text)


def test_counts(docs, rows, no_docs):
    got = Counter(map(tuple, count_tokens(docs, BYTES, limit=60, chunk_chars=4_000).collect()))
    want = [(d, len((t or "").encode()), len(ids(BYTES, t))) for d, t, *_ in rows]
    assert got == Counter((*w, w[2] > 60) for w in want)
    assert count_tokens(no_docs, BYTES).count() == 0


def test_files_give_back_every_document(spark, docs, rows, no_docs, folder):
    files = write_token_files(docs, folder, WORDS, end_id=1)
    got = read_token_files(files).orderBy("start").collect()
    want = [(d, ids(WORDS, t) + [1]) for d, t, *_ in rows]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((d, len(i), crc(i)) for d, i in want)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    keys = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert keys == sorted(keys)
    first = files.first()
    with TokenFile(first.path) as file:
        assert [file.document(i).tolist() for i in range(len(file))] == [i.tolist() for _, i in file.documents()]
    assert read_token_files(write_token_files(no_docs, folder + "-none", WORDS, 1)).count() == 0


@pytest.mark.parametrize(
    ("path", "system", "there"),
    [
        ("/data/x", "LocalFileSystem", "/data/x"), ("file:/data/x", "LocalFileSystem", "/data/x"), ("file:///data/x", "LocalFileSystem", "/data/x"),
        ("dbfs:/data/x", "LocalFileSystem", "/dbfs/data/x"), ("s3a://bucket/x", "S3FileSystem", "bucket/x"), ("s3n://bucket/x", "S3FileSystem", "bucket/x"),
        ("gs://bucket/x", "GcsFileSystem", "bucket/x"), ("abfss://box@account.dfs.core.windows.net/x", "AzureFileSystem", "box/x"),
    ],
)
def test_storage_of_each_scheme(monkeypatch, path, system, there):
    monkeypatch.setenv("AWS_REGION", "eu-west-1")
    monkeypatch.setenv("AWS_EC2_METADATA_DISABLED", "true")
    opened, at = open_storage(path)
    assert (type(opened).__name__, at) == (system, there)


def test_elias_fano_round_trip():
    rng = np.random.default_rng(2)
    for n, top in ((0, 1), (1, 5), (3, 0), (2_000, 50), (2_000, 10**9)):
        values = np.sort(rng.integers(0, top + 1, n))
        coded = EliasFano.encode(values)
        assert coded.values().tolist() == values.tolist()
        assert [coded.select(i) for i in range(0, n, 7)] == values[::7].tolist()
    assert sum(map(len, coded.parts())) * 8 < 2_000 * (2 + np.log2(10**9 / 2_000) + 1.5)


def plain_best_fit(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        gaps.append(capacity) if not fits else None
        best = min(fits, default=capacity)
        gaps.remove(best)
        gaps.append(best - n)
    return len(gaps)


def test_best_fit_uses_as_few_sequences_as_piece_by_piece():
    for seed in range(60):
        random.seed(seed)
        lengths = [random.randint(1, random.choice([20, 9, 3])) for _ in range(random.randint(1, 120))]
        runs = best_fit_runs(Counter(lengths), 20)
        fill = defaultdict(list)
        for rank, n in enumerate(sorted(lengths, reverse=True)):
            run = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1]
            fill[run[1] + rank - run[0]].append((run[2], n))
        for pieces in fill.values():
            pieces.sort()
            assert [at for at, _ in pieces] == np.cumsum([0] + [n for _, n in pieces])[:-1].tolist()
            assert sum(n for _, n in pieces) <= 20
        assert len(fill) == plain_best_fit(lengths, 20)


def test_packing_places_every_id_once(docs, rows, no_docs, folder):
    got = pack(docs, BYTES, end_id=0, capacity=256, path=folder).collect()
    assert sum(r.length for r in got) == sum(len(ids(BYTES, t)) + 1 for _, t, *_ in rows)
    known = {d: ids(BYTES, t) + [0] for d, t, *_ in rows if d is not None}
    for r in got:
        if r.doc_id is not None:
            assert r.ids_crc32 == crc(known[r.doc_id][r.start : r.start + r.length])
            assert r.length == 256 or r.piece == 0
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == np.cumsum([0] + [n for _, n in pieces])[:-1].tolist()
    assert pack(no_docs, BYTES, 0, 256, folder + "-none").count() == 0
    packed = pack(docs, BYTES, 0, 256, folder + "-ids", with_ids=True)
    assert all(crc(r.ids) == r.ids_crc32 and len(r.ids) == r.length for r in packed.collect())
    assert sorted(len(r.ids) for r in training_sequences(packed).collect()) == sorted(sum(n for _, n in s) for s in sequences.values())
    assert pack(no_docs, BYTES, 0, 256, folder + "-no-ids", with_ids=True).count() == 0
