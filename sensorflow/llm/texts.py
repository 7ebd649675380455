"""Reading whole documents in Arrow batches, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text handled at once by the vectorized steps, which need several times as much memory.
SLICE_BYTES = 4 << 20
#: The same for word hashes, which need about sixty times as much.
HASH_BYTES = 1 << 19


def free_name(table: DataFrame, name: str) -> str:
    """`name`, with underscores added until `table` has no such column."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def string_column(batch: pa.RecordBatch, name: str) -> pa.StringArray:
    """Column `name` with nulls as empty strings."""
    column = pc.fill_null(batch.column(batch.schema.get_field_index(name)), "")
    return column if column.type == pa.string() else column.cast(pa.string())


def small_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python a few MB at a time, unless the session
    has a limit of its own. By default 10,000 rows go at once, however long,
    and executors need several times their size outside the heap."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(SLICE_BYTES))


def release_memory() -> None:
    """Give back what Arrow keeps of freed memory. Spark's worker processes
    outlive their tasks, and so would the memory of the largest batch."""
    pa.default_memory_pool().release_unused()


def utf8(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each starts (one more for the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, (offsets - offsets[0] if len(texts) else np.zeros(1)).astype(np.int64)


def row_slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows [a, b) of at most `most` bytes together; a longer row is a run of its own."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, side="right")) - 1)
        yield a, b
        a = b


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of values[offsets[i]:offsets[i + 1]] for every i, zero for empty runs."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64), np.cumsum(values, axis=0, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


#: Word hashes are polynomials in this odd number, modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(n: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse modulo 2**64, kept for the process."""
    if len(cache.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 2 * HASH_BYTES), base, np.uint64)
            steps[0] = 1
            cache[name] = np.cumprod(steps)
    return cache["up"][:n], cache["down"][:n]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in lower-case UTF-8 `data`: runs of letters
    and digits; each character of the CJK ideographs is a word."""
    word = _WORD[data]
    for lead, seconds, width in ((0xC2, range(0x80, 0xC0), 2), (0xE2, (0x80, 0x81), 3), (0xE3, (0x80,), 3)):  # punctuation outside ASCII
        at = np.flatnonzero(data[:-1] == lead)
        at = at[np.isin(data[at + 1], seconds)]
        for k in range(width):
            word[np.minimum(at + k, len(data) - 1)] = False
    before = np.concatenate([[False], word])[: len(word)]
    start = word & ~before
    alone = np.flatnonzero((data >= 0xE4) & (data <= 0xE9) & word)
    start[alone] = True
    after = alone[alone + 3 < len(data)] + 3
    start[after[word[after]]] = True
    starts = np.flatnonzero(start)
    ends = np.flatnonzero(word & ~np.concatenate([word[1:], [False]])) + 1  # of runs of words
    return starts, np.minimum(ends[np.searchsorted(ends, starts, side="right")], np.append(starts[1:], len(data))) if len(starts) else starts


def hashed_words(texts: pa.StringArray, prefixes: tuple[int, ...] = ()) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Slices of the texts in order: the first one's index, the place of each
    text's first word (one more for the end), and the words' 64-bit hashes,
    then hashes of their first n bytes for each n in `prefixes` (of shorter
    words, the whole)."""
    for a, b in row_slices(utf8(texts)[1], HASH_BYTES):
        part, rows = utf8(pc.utf8_lower(texts.slice(a, b - a)))
        # a line break after each text keeps words apart
        part, rows = np.insert(part, rows[1:], 10), rows + np.arange(b - a + 1)
        starts, ends = word_bounds(part)
        up, down = _powers(len(part) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:-1])])
        cut = [ends, *(np.minimum(starts + n, ends) for n in prefixes)]
        yield a, np.searchsorted(starts, rows), [mix((sums[e] - sums[starts]) * down[starts]) for e in cut]
    release_memory()
