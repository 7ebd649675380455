"""Token-id files for training: ids end to end, document boundaries in Elias-Fano code.

A file holds, one after the other: the ids as little-endian integers of 2 or
4 bytes; the Elias-Fano parts of the documents' end offsets and of their
sorted doc_ids; a JSON footer that locates them; the footer's length (4
bytes) and the mark `IDS1`. Files are numbered in doc_id order.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorflow.llm.elias_fano import EliasFano
from sensorflow.llm.texts import string_column
from sensorflow.llm.tokens import TextEncoder, load_tokenizer_json
from sensorflow.sources.tables import read_table
from sensorflow.workspace import run_dir

MARK = b"IDS1"
#: Ids read at once.
READ_IDS = 1 << 20


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there.

    Takes local paths and the schemes file, s3, s3a, s3n, gs, abfs, abfss, hdfs,
    viewfs and dbfs. Keys, regions and addresses of object stores come from the
    environment (such as AWS_ACCESS_KEY_ID, AWS_REGION and AWS_ENDPOINT_URL) or
    the machine's role, not from Spark's settings.
    """
    scheme, colon, rest = path.partition(":")
    if colon and scheme in ("s3", "s3a", "s3n"):
        there = rest.lstrip("/")
        return fs.S3FileSystem(region=os.environ.get("AWS_REGION") or fs.resolve_s3_region(there.split("/")[0])), there
    if colon and scheme == "dbfs":  # mounted on every machine
        path = f"/dbfs/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(path)


class TokenFile:
    """One file's boundaries in memory; its ids are read as they are asked for."""

    def __init__(self, path: str):
        system, path = open_storage(path)
        self._file = system.open_input_file(path)
        size = self._file.size()
        tail = self._file.read_at(8, size - 8)
        if tail[4:] != MARK:
            raise ValueError(f"not a token file, or cut short: {path}")
        length = int.from_bytes(tail[:4], "little")
        footer = json.loads(self._file.read_at(length, size - 8 - length))
        self.dtype = np.dtype(footer["dtype"])
        self.null_ids, self.first_id = footer["null_ids"], footer["first_id"]
        self.ends, self._ids = (
            EliasFano(p["count"], p["low_bits"], *(self._file.read_at(n, at) for at, n in p["parts"])) for p in (footer["ends"], footer["doc_ids"])
        )

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self.ends.count

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids at places start to stop of the file."""
        width = self.dtype.itemsize
        return np.frombuffer(self._file.read_at((stop - start) * width, start * width), self.dtype)

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document."""
        return self.read(self.ends.select(i - 1) if i else 0, self.ends.select(i))

    def doc_ids(self) -> list[int | None]:
        return [None] * self.null_ids + (self._ids.values() + self.first_id).tolist()

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """Start and ids of every document in order, read in large runs."""
        ends = self.ends.values()
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        a = 0
        while a < len(ends):
            b = max(a + 1, int(np.searchsorted(ends, starts[a] + READ_IDS, side="right")))
            ids = self.read(int(starts[a]), int(ends[b - 1]))
            yield from ((int(s), ids[s - starts[a] : e - starts[a]]) for s, e in zip(starts[a:b], ends[a:b]))
            a = b


def _write_file(path: str, encoder: TextEncoder, end_id: int, batches: Iterator[pa.RecordBatch]) -> tuple[int, int]:
    """Write one file from (doc_id, text) batches sorted by doc_id; its documents and ids.

    It is written under a name of its own and then renamed, so a lost or
    repeated task leaves one whole file.
    """
    system, target = open_storage(path)
    system.create_dir(os.path.dirname(target), recursive=True)
    lengths, doc_ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    nulls, at = 0, 0
    with system.open_output_stream(mine := f"{target}.{uuid.uuid4().hex}") as out:

        def put(data: bytes) -> list[int]:
            nonlocal at
            out.write(data)
            at += len(data)
            return [at - len(data), len(data)]

        for batch in batches:
            nulls += batch.column(0).null_count
            doc_ids.append(batch.column(0).drop_null().to_numpy())
            for _, ids, starts in encoder.encode(string_column(batch, "text")):
                put(np.insert(ids, starts[1:], end_id).astype(encoder.dtype).tobytes())
                lengths.append(np.diff(starts) + 1)
        ends, sorted_ids = np.cumsum(np.concatenate(lengths)), np.concatenate(doc_ids)
        first = int(sorted_ids[0]) if len(sorted_ids) else 0
        footer = {"dtype": encoder.dtype.str, "null_ids": nulls, "first_id": first}
        for name, values in (("ends", ends), ("doc_ids", sorted_ids - first)):
            coded = EliasFano.encode(values)
            footer[name] = {"count": coded.count, "low_bits": coded.low_bits, "parts": [put(p) for p in coded.parts()]}
        put(text := json.dumps(footer).encode())
        put(len(text).to_bytes(4, "little") + MARK)
    system.move(mine, target)
    return len(ends), int(ends[-1]) if len(ends) else 0


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write the ids of every document, each followed by `end_id`, as files
    under `path` in doc_id order; return the list of files: file, path,
    n_docs, n_ids, first_place (ids in all files before it).

    Rows without a doc_id come first; rows that share one keep the order of
    the table; a null text is empty. `path` must be storage that all tasks
    reach.
    """
    tokenizer_json = load_tokenizer_json(tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        file = f"{path}/ids/{part:06d}.ids"
        n_docs, n_ids = _write_file(file, TextEncoder.shared(tokenizer_json), end_id, (b for some in ([first], batches) for b in some))
        yield pa.RecordBatch.from_pydict({"file": [part], "path": [file], "n_docs": [n_docs], "n_ids": [n_ids]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("place"))
    files = rows.repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place").select("doc_id", "text").mapInArrow(write, "file long, path string, n_docs long, n_ids long")
    files.write.parquet(f"{path}/files")
    found = sorted(docs.sparkSession.read.parquet(f"{path}/files").collect())  # a row a file
    places = accumulate((f.n_ids for f in found), initial=0)
    return docs.sparkSession.createDataFrame([(*f, p) for f, p in zip(found, places)], "file long, path string, n_docs long, n_ids long, first_place long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read files listed by `write_token_files`, one a task: doc_id, start
    (ids of all documents before it), n_tokens, ids_crc32 (of the ids as
    unsigned 32-bit little-endian integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with TokenFile(row["path"]) as file:
                    found = [(start + row["first_place"], len(ids), zlib.crc32(ids.astype("<u4"))) for start, ids in file.documents()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (file.doc_ids(), *zip(*found))], ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = max(1, files.count())
    order = F.row_number().over(Window.orderBy("file")) - 1
    return files.withColumn("task", order).repartitionById(n, "task").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, base: str, tokenizer_path: str | None = None, path: str | None = None) -> DataFrame:
    """Write every document's ids by a word vocabulary, each ended by id 1, and
    return each document's place and checksum as read back from the files."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read_table(spark, base, "documents"), path or run_dir(spark, "token_files"), tokenizer_path, end_id=1)
    return read_token_files(files)
