"""Token counts of whole documents, however long.

Ordinary documents go through the task's `TextEncoder` in batches. A huge one
is encoded in overlapping chunks with character offsets. Two neighbouring
chunks are joined where both end a token at the same stable boundary: a space
between a word and something that is not white space, which ends a piece in
any context, so the ids left and right of it are those of the whole text. If
the overlap holds no such place, it is widened until it does.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.texts import string_column
from sensorflow.llm.tokens import TextEncoder, load_tokenizer_json
from sensorflow.sources.tables import read_table

#: Longer documents are encoded in chunks.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_STABLE = re.compile(r"(?<=[^\W_]) (?=[^\s\x1c-\x1f])")


def encode_in_chunks(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[list[int]]:
    """The ids of `text` in runs, equal end to end to those of encoding it whole."""
    start, end = 0, min(chunk, len(text))
    left = tokenizer.encode(text[start:end], add_special_tokens=False)
    done = 0  # tokens of `left` that were given out with the chunk before
    while end < len(text):
        wide, joint = overlap, None
        while joint is None and end - wide > start:
            begin = end - wide
            right_end = min(end + chunk, len(text))
            right = tokenizer.encode(text[begin:right_end], add_special_tokens=False)
            joint = _common_boundary(text, left.offsets, start, end, right.offsets, begin)
            wide *= 4
        if joint is None:  # no stable place in the whole chunk: make it longer
            end = min(end + 2 * (end - start), len(text))
            left = tokenizer.encode(text[start:end], add_special_tokens=False)
            # what was given out ended at a stable boundary, so it is still the same tokens
            continue
        yield left.ids[done : joint[0]]
        left, done, start, end = right, joint[1], begin, right_end
    yield left.ids[done:]


def _common_boundary(text: str, left: list, left_start: int, left_end: int, right: list, right_start: int) -> tuple[int, int] | None:
    """Tokens of either chunk before the last stable boundary at which both end one, or None."""
    ends = [{e + s: i + 1 for i, (_, e) in enumerate(offsets) if e + s > right_start} for offsets, s in ((left, left_start), (right, right_start))]
    places = [m.start() for m in _STABLE.finditer(text, right_start + 1, left_end)]
    return next(((ends[0][p], ends[1][p]) for p in reversed(places) if p in ends[0] and p in ends[1]), None)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_bytes (UTF-8),
    n_tokens as the `tokenizers` library counts them without added special
    tokens, over_limit (n_tokens > limit).

    A null text counts as empty. Repeated rows stay repeated, other columns
    are not read, and an empty table gives an empty result.
    """
    tokenizer_json = load_tokenizer_json(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(tokenizer_json)
        for batch in batches:
            texts = string_column(batch, "text")
            huge = pc.greater(pc.utf8_length(texts), chunk_chars)
            counts = encoder.counts(pc.if_else(huge, "", texts))
            for i in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
                counts[i] = sum(map(len, encode_in_chunks(encoder.tokenizer, texts[int(i)].as_py(), chunk_chars)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(counts), pa.array(counts > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts of every document by a byte-level vocabulary, to find those over a 512-token context."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, base, "documents"), path)
