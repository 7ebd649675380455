"""Fill-in-the-middle texts against a plain version on strings."""

import hashlib
import random
import re

import pytest
import zstandard

from sensorflow.llm.fill_middle import choices, compress_text, document_fill_in_middle, fill_in_middle, find_cut, store_frames, with_digests

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(doc_id, text):
    """n, form, prefix_chars, middle_chars, output"""
    text = text or ""
    units = UNIT.findall(text)
    h = choices(doc_id)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_choices_are_groups_of_the_digest():
    digest = hashlib.sha256(b"42:17").hexdigest()
    assert choices(17) == [int(digest[:8], 16), int(digest[8:16], 16), int(digest[16:24], 16), int(digest[24:32], 16)]


@pytest.mark.parametrize("frame_bytes", [1, 3, 7, 1_000])
def test_cuts_in_frames_of_any_size(frame_bytes):
    random.seed(4)
    compress, decompress = zstandard.ZstdCompressor().compress, zstandard.ZstdDecompressor().decompress
    for _ in range(200):
        text = "".join(random.choices(["a", "bé", "中", " ", "\n\t", "\xa0", "\U0001f600"], k=random.randint(1, 30)))
        frames = compress_text(text.encode(), compress, frame_bytes)
        units = UNIT.findall(text)
        assert b"".join(decompress(f.data) for f in frames).decode() == text
        assert (frames[-1].units, frames[-1].chars) == (len(units), len(text))
        for k in range(len(units) + 1):
            i, at, chars = find_cut(frames, k, decompress)
            before = b"".join(decompress(f.data) for f in frames[:i]) + decompress(frames[i].data)[:at]
            assert (before.decode(), chars) == ("".join(units[:k]), len("".join(units[:k])))


@pytest.mark.parametrize("frame_bytes", [50, 1 << 18])
def test_outputs(spark, docs, rows, no_docs, frame_bytes):
    more = [(100 + i, t, None, None) for i, t in enumerate(["one two  three\n", " \t ", "<P>", "a < P> b", "<S", "x"] * 12)]
    table = docs.select("doc_id", "text", "lang", "source").unionByName(spark.createDataFrame(more, "doc_id long, text string, lang string, source string"))
    made = fill_in_middle(store_frames(table, frame_bytes))
    want = [(d, *plain_version(d, t), t or "") for d, t, *_ in [*rows, *more]]
    assert {w[2] for w in want} == {"plain", "spm", "psm"}
    reader = zstandard.ZstdDecompressor()
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, "".join(p.decode() for p in [reader.stream_reader(b"".join(map(bytes, r.frames)), read_across_frames=True).read()])) for r in made.collect()]
    assert sorted(got, key=repr) == sorted((w[:-1] for w in want), key=repr)
    digests = [(r.doc_id, r.output_sha256, r.restored_sha256) for r in with_digests(made).collect()]
    assert sorted(digests, key=repr) == sorted(((w[0], sha(w[5]), sha(w[6])) for w in want), key=repr)
    assert with_digests(fill_in_middle(store_frames(no_docs))).count() == 0


def test_stored_documents(spark, odd, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    want = {d: plain_version(d, t) for d, t in texts.items()}
    got = {r.doc_id: tuple(r)[1:] for r in document_fill_in_middle(spark, odd, folder).collect()}
    assert got == {d: (*w[:4], sha(w[4]), sha(texts[d] or "")) for d, w in want.items()}
