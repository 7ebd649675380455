"""Packing documents into training sequences of a fixed number of tokens by best fit.

Pieces are range-sorted by length, longest first. Each superstep takes all
pieces of one length: they find their successor among the open gaps, the
smallest that is long enough, and where several want the same gap the rank
decides, the k-th piece getting the k-th sequence with such a gap. Then the
gaps are updated and the next length follows. This is best-fit decreasing,
done for all pieces of a length at once.

Which ranks go to which sequences depends only on how many pieces have each
length: a table of at most `capacity` rows, whatever the corpus. The supersteps
run on those counts; the pieces themselves are sorted, ranked and placed in
parallel.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.texts import small_batches, string_column
from sensorflow.llm.tokens import TextEncoder, load_tokenizer_json
from sensorflow.sources.tables import read_table
from sensorflow.workspace import run_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
WITH_IDS = f"{PIECES}, ids array<int>"


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Each document's ids and `end_id`, in pieces of `capacity` ids, of which
    the first may be shorter; the ids themselves only if asked for."""
    tokenizer_json = load_tokenizer_json(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(tokenizer_json)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for a, flat, starts in encoder.encode(string_column(batch, "text")):
                rows, parts = [], []
                for i in range(len(starts) - 1):
                    ids = np.append(flat[starts[i] : starts[i + 1]], end_id).astype("<u4")
                    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = ends[piece - 1] if piece else 0
                        rows.append((doc_ids[a + i], piece, start, end - start, zlib.crc32(ids[start:end])))
                    parts.append(ids)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                if with_ids:
                    edges = np.cumsum([0] + [r[3] for r in rows], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(edges, np.concatenate(parts).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, WITH_IDS if with_ids else PIECES)


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for pieces ranked by falling length, as rows (first rank, first
    sequence, offset): from a run's first rank on, each next piece goes to the
    next sequence at that offset, up to the next run.

    counts: number of pieces of each length from 1 to `capacity`.
    """
    runs: list[tuple[int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, how many)
    sizes: list[int] = []  # the gaps there are, sorted
    rank = opened = 0

    def open_gap(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            k = bisect_left(sizes, length)
            if k < len(sizes):
                gap = sizes[k]
                first, there = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[k]
            else:
                gap, first, there = capacity, opened, left
            each = min(gap // length, left)  # pieces that one such gap takes in a row
            used = min(there, left // each)
            runs += [(rank + j * used, first, capacity - gap + j * length) for j in range(each)]
            rank, left = rank + each * used, left - each * used
            open_gap(gap - each * length, first, used)
            if gap == capacity:
                opened += used
            else:
                open_gap(gap, first + used, there - used)
    return np.array(runs, np.int64).reshape(-1, 3)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, path: str, with_ids: bool = False) -> DataFrame:
    """Place every document's ids in as few sequences of `capacity` ids as best
    fit gives: one row a piece with doc_id, piece, start, length, ids_crc32,
    sequence_id and offset (its place there; sequences have no inner gaps), and
    with `with_ids` the piece's ids.

    Null text is empty: a piece that holds only `end_id`. Repeated documents
    are packed as often as they come. `path` is a new shared folder for the
    pieces, so the texts are encoded once.
    """
    spark, schema = docs.sparkSession, WITH_IDS if with_ids else PIECES
    cut_documents(docs, tokenizer_path, end_id, capacity, with_ids).write.parquet(f"{path}/pieces")
    pieces = spark.read.schema(schema).parquet(f"{path}/pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    order = [F.desc("length"), "doc_id", "piece"]
    (
        pieces.withColumn("tie", F.monotonically_increasing_id())  # spreads repeated rows
        .repartitionByRange(*order, "tie").sortWithinPartitions(*order, "tie").drop("tie")
        .withColumn("place", F.monotonically_increasing_id())
        .write.parquet(f"{path}/sorted")
    )
    ranked = spark.read.schema(f"{schema}, place long").parquet(f"{path}/sorted")
    part = F.shiftright("place", 33)
    sizes = sorted(ranked.groupBy(part.alias("part")).count().collect())  # a row a partition
    parts = np.array([r.part for r in sizes], np.int64)
    before = np.cumsum([0] + [r["count"] for r in sizes])
    runs = best_fit_runs(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, places = batch.columns
            at = places.to_numpy()
            rank = before[np.searchsorted(parts, at >> 33)] + (at & ((1 << 33) - 1))
            run = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(run[:, 1] + rank - run[:, 0]), pa.array(run[:, 2])], [*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def training_sequences(packed: DataFrame) -> DataFrame:
    """The sequences that `pack` made with ids: sequence_id, ids (no more than its capacity)."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2,048 ids of a byte-level vocabulary, each document ended by id 0."""
    return pack_for_training(read_table(spark, base, "documents"), tokenizer_path)


def pack_for_training(docs: DataFrame, tokenizer_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """`pack` with the vocabulary and sequence length used for training."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(docs, path, end_id=0, capacity=2048, path=run_dir(docs.sparkSession, "packing"), with_ids=with_ids)
