"""Fill-in-the-middle training texts from documents kept as compressed frames.

A document is stored as independent zstandard frames of bounded size, each with
the number of units (words with the white space before them, and white space
at the end of the text) up to its end.
Two random unit numbers cut a text into prefix, middle and suffix, which are
written in another order between markers, so that a model learns to fill in
the middle. Only the frames that hold a cut are opened; the others are copied
as they are, since frames written one after another are again a valid
zstandard stream. Digests are taken frame by frame.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.texts import string_column
from sensorflow.sources.tables import read_table
from sensorflow.workspace import run_dir

#: Bytes of text in a frame.
FRAME_BYTES = 1 << 18
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Order of the sections in each form's output, each after its marker.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Of 100 documents, those that are rearranged, and of 100 such, those that start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80

FRAMES = "doc_id long, has_marker boolean, frames array<struct<units:long,chars:long,data:binary>>"
OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>"

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


class Frame(NamedTuple):
    units: int  #: that end in this frame or before it
    chars: int  #: code points in this frame and before it
    data: bytes  #: the compressed text


def unit_ends(data: np.ndarray, ends_there: bool = True) -> np.ndarray:
    """Where runs of other characters than white space end in UTF-8 `data`; one
    at its end counts only if it `ends_there` and does not go on after it."""
    white = _WHITE[data]
    return np.flatnonzero(~white & np.append(white[1:], ends_there)) + 1


def _chars(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def compress_text(text: bytes, compress, frame_bytes: int = FRAME_BYTES) -> list[Frame]:
    """The text as frames of about `frame_bytes`, split between characters."""
    data, frames, start, units, chars = np.frombuffer(text, np.uint8), [], 0, 0, 0
    while start < len(data):
        stop = min(start + frame_bytes, len(data))
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop += 1
        part = data[start:stop]
        last = stop == len(data)
        units += len(unit_ends(part, last or bool(_WHITE[data[stop]]))) + int(last and _WHITE[part[-1]])
        chars += _chars(part)
        frames.append(Frame(units, chars, compress(part)))
        start = stop
    return frames


def find_cut(frames: list[Frame], unit: int, decompress) -> tuple[int, int, int]:
    """Where `unit` units end: the frame, the byte in it and the code points before."""
    if not unit:
        return 0, 0, 0
    i = bisect_left(frames, unit, key=lambda f: f.units)
    data = np.frombuffer(decompress(frames[i].data), np.uint8)
    before = frames[i - 1] if i else Frame(0, 0, b"")
    ends = np.append(unit_ends(data), len(data))  # the last unit of a text may be white space
    at = int(ends[unit - before.units - 1])
    return i, at, before.chars + _chars(data[:at])


def section(frames: list[Frame], start: tuple[int, int, int], stop: tuple[int, int, int] | None, compress, decompress) -> Iterator[bytes]:
    """Frames of the text between two cuts; None: to the end. Frames without a cut stay as they are."""
    last = stop[0] if stop else len(frames) - 1
    for i in range(start[0], last + 1):
        a = start[1] if i == start[0] else 0
        b = stop[1] if stop and i == last else None
        if not a and b is None:
            yield frames[i].data
        elif part := decompress(frames[i].data)[a:b]:
            yield compress(part)


def choices(doc_id: int | None) -> list[int]:
    """Four random numbers that depend on the document's id alone; a null id is written as nothing."""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def restored(frames: Iterable[bytes], form: str, decompress) -> Iterator[bytes]:
    """The text that an output was made from, in parts, found by its markers alone.

    The output is read once to find where each section starts, and then
    section by section.
    """
    frames = list(frames)
    if form == "plain":
        yield from map(decompress, frames)
        return
    order = FORMS[form]
    starts = {}
    for i, frame in enumerate(frames):
        if len(frame) < 64 and (text := decompress(frame)) in order:  # a marker is a frame of its own
            starts[text] = i
    ends = dict(zip(order, [*(starts[m] for m in order[1:]), len(frames)]))
    for marker in (PREFIX, MIDDLE, SUFFIX):
        yield from map(decompress, frames[starts[marker] + 1 : ends[marker]])


def _codec():
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress


def store_frames(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, has_marker (the text
    holds one of the markers), frames.

    A null text counts as empty and has no frames. Repeated rows stay repeated,
    other columns are not read, and an empty table gives an empty result.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, _ = _codec()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), string_column(batch, "text")):
                text = text.as_buffer().to_pybytes()
                frames = [f._asdict() for f in compress_text(text, compress, frame_bytes)]
                rows.append({"doc_id": doc_id, "has_marker": any(m in text for m in (PREFIX, SUFFIX, MIDDLE)), "frames": frames})
            yield pa.RecordBatch.from_pylist(rows, _FRAMES)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(store, FRAMES)


_FRAMES = pa.schema([("doc_id", pa.int64()), ("has_marker", pa.bool_()), ("frames", pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())])))])
_OUTPUT = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("frames", pa.list_(pa.binary()))])


def fill_in_middle(stored: DataFrame) -> DataFrame:
    """Rearrange documents that `store_frames` stored: doc_id, n (units),
    form, prefix_chars, middle_chars, frames (the output, which any zstandard
    reader takes joined).

    An id decides its document's form and cuts, so a repeated run gives the
    same texts. Empty texts and those that hold a marker stay plain.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, decompress = _codec()
        markers = {m: compress(m) for m in (PREFIX, SUFFIX, MIDDLE)}
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                frames = [Frame(**f) for f in row["frames"]]
                n = frames[-1].units if frames else 0
                first, second, rearranged, suffix_first = choices(row["doc_id"])
                out = {"doc_id": row["doc_id"], "n": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "frames": [f.data for f in frames]}
                if frames and not row["has_marker"] and rearranged % 100 < REARRANGED:
                    form = "spm" if suffix_first % 100 < SUFFIX_FIRST else "psm"
                    a, b = (find_cut(frames, cut, decompress) for cut in sorted((first % (n + 1), second % (n + 1))))
                    bounds = {PREFIX: ((0, 0, 0), a), MIDDLE: (a, b), SUFFIX: (b, None)}
                    parts = [part for m in FORMS[form] for part in (markers[m], *section(frames, *bounds[m], compress, decompress))]
                    out |= {"form": form, "prefix_chars": a[2], "middle_chars": b[2] - a[2], "frames": parts}
                rows.append(out)
            yield pa.RecordBatch.from_pylist(rows, _OUTPUT)

    return stored.mapInArrow(rearrange, OUTPUT)


def with_digests(outputs: DataFrame) -> DataFrame:
    """Replace the frames of `fill_in_middle` by output_sha256 and
    restored_sha256, of the output and of the text rebuilt from it."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, decompress = _codec()
        for batch in batches:
            digests = []
            for row in batch.select(["form", "frames"]).to_pylist():
                output, text = hashlib.sha256(), hashlib.sha256()
                for part in row["frames"]:
                    output.update(decompress(part))
                for part in restored(row["frames"], row["form"], decompress):
                    text.update(part)
                digests.append((output.hexdigest(), text.hexdigest()))
            columns = [pa.array(c, pa.string()) for c in (zip(*digests) if digests else ((), ()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "output_sha256", "restored_sha256"])

    return outputs.mapInArrow(digest, OUTPUT.replace("frames array<binary>", "output_sha256 string, restored_sha256 string"))


def document_fill_in_middle(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Store all documents as frames under `path`, rearrange them for
    fill-in-the-middle training, and return each one's cuts and digests, which
    show that every text can be rebuilt."""
    path = path or run_dir(spark, "fill_in_middle")
    store_frames(read_table(spark, base, "documents")).write.parquet(path)
    return with_digests(fill_in_middle(spark.read.schema(FRAMES).parquet(path)))
