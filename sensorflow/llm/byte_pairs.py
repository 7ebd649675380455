"""Byte-pair encoding of whole texts from a file of merge ranks, and decoding.

A pattern splits a text into words. A word's bytes are its first parts; the
two neighbours whose joined bytes have the lowest rank become one part, again
and again, until no neighbours are in the rank map. The ranks of the parts are
the ids. Each task merges a distinct word once and remembers it. Decoding
looks up each id's bytes and joins them, in Spark's own functions.
"""

from __future__ import annotations

import base64
import os
from array import array as pack
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.texts import row_slices, string_column, utf8
from sensorflow.sources.tables import read_table

#: How texts are split into words for the byte-level vocabularies.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space at which a word starts whatever surrounds it; texts are split a stretch at a time, from one such place to another.
_WORD_START = r"(?<=\S) (?=\p{L})"
STRETCH_CHARS = 1 << 20
#: Distinct words remembered by a task, about 100 MB at most.
MEMO_WORDS = 500_000
#: Longer words are merged each time.
MEMO_CHARS = 64


def load_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a file with one base64 token and its rank a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: lowest rank first, leftmost of equals."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    end = list(range(1, n + 1))  # of the part that starts here; 0: none does
    before = list(range(-1, n))  # start of the part before the one that starts here

    def pair(a: int, b: int) -> tuple[int, int, int, int] | None:
        """Rank, starts and end of neighbouring parts that can become one."""
        rank = ranks.get(word[a : end[b]]) if a >= 0 and b < n else None
        return None if rank is None else (rank, a, b, end[b])

    heap = [p for a in range(n - 1) if (p := pair(a, a + 1))]
    heapify(heap)
    while heap:
        _, a, b, c = heappop(heap)
        if end[a] != b or end[b] != c:
            continue  # one of the two has changed since
        end[a], end[b], before[c] = c, 0, a
        for p in (pair(before[a], a), pair(a, c)):
            if p:
                heappush(heap, p)
    out, a = [], 0
    while a < n:
        out.append(ranks[word[a : end[a]]])
        a = end[a]
    return out


class WordEncoder:
    """Encodes texts and remembers the ids of their words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORD_PATTERN):
        import regex

        self.ranks = ranks
        self.words = regex.compile(pattern).findall
        self.word_start = regex.compile(_WORD_START).search
        self.memo: dict[str, bytes] = {}

    def _merge(self, word: str) -> bytes:
        ids = pack("i", merge_word(word.encode(), self.ranks)).tobytes()
        if len(word) <= MEMO_CHARS:
            if len(self.memo) >= MEMO_WORDS:
                self.memo.clear()
            self.memo[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers."""
        out, start = [], 0
        while start < len(text):
            cut = self.word_start(text, start + STRETCH_CHARS) if len(text) - start > STRETCH_CHARS else None
            stop = cut.start() if cut else len(text)
            words = self.words(text[start:stop])
            ids = list(map(self.memo.get, words))
            out.append(b"".join(ids) if None not in ids else b"".join([self._merge(w) if i is None else i for w, i in zip(words, ids)]))
            start = stop
        return b"".join(out)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = WORD_PATTERN) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, ids.

    Special tokens written out in a text are ordinary text. A null text counts
    as empty and has no ids. Repeated rows stay repeated, other columns are not
    read, and an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(ranks, pattern)
        for batch in batches:
            texts = string_column(batch, "text")
            for a, b in row_slices(utf8(texts)[1]):
                ids = [encoder.encode(t) for t in texts[a:b].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of id lists stands for.

    The vocabulary is a literal list of pieces in hexadecimal, so that any
    bytes can be joined as text. An id outside it is an error.
    """
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    literal = F.split(F.lit(" ".join(pieces)), " ")
    return F.unhex(F.array_join(F.transform(ids, lambda i: literal[i]), ""))


def document_byte_pairs(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Check sums of every document's ids and of what they decode to, which show
    whether two corpora are encoded alike and whether the texts survive."""
    ranks = load_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = F.col("ids")
    return encode_texts(read_table(spark, base, "documents"), ranks).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded(ids, ranks), 256).alias("decoded_sha256"),
    )
