"""What the vector searches share: reading vectors, query blocks and ranking.

Equal vectors are searched as one, with the smallest of their ids: a result of
k neighbours can name no others. So a vector copied any number of times costs
no more than k + 1 rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Bytes of query vectors sent to all tasks at once; further queries go in a pass of their own.
QUERY_BYTES = 64 << 20
#: Queries compared at once with a batch of vectors.
QUERY_STEP = 1_024


def usable_vectors(table: DataFrame, component: Callable[[Column], Column]) -> DataFrame:
    """The rows of `table` (vec_id, embedding): vec_id, vector (the components
    as `component` turns them).

    Rows without id or vector, or with a null or non-finite component, take no
    part. Rows equal in both count once; different vectors under one id are
    vectors of their own.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vector = F.transform("embedding", lambda x: component(x.cast("double")))
    return table.where("vec_id is not null and embedding is not null").where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).distinct()


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """One row a distinct vector, with its k + 1 smallest ids."""
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return vectors.withColumn("rank", rank).where(F.col("rank") <= k + 1).groupBy("vector").agg(F.collect_list("vec_id").alias("ids"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of `width` numbers; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy()
    out = np.zeros((len(lengths), width))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def widest(vectors: DataFrame) -> int:
    """The most components that a vector has, 1 at least."""
    return max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 1)


#: Finds pairs (query, row, score) among some queries and a batch of vectors; gets each query's lowest score that still matters.
PairFinder = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def best_pairs(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k best pairs of each query, ties by row."""
    order = np.lexsort((row, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def search(vectors: DataFrame, is_query: Column, k: int, finder: Callable[[np.ndarray], PairFinder], score_type: str, path: str) -> DataFrame:
    """The k best vectors for each query: query_id, rank from 1, vec_id, score; ties go to the smaller id.

    Different vectors under one id are queries of their own, each with ranks
    from 1, and can be each other's neighbours.

    Every block of queries is sent to all tasks, each of which keeps the best
    of its own vectors; `finder(queries)` makes the part that compares them.
    The vectors and, block by block, the results are written under `path`, a
    new shared folder.
    """
    spark = vectors.sparkSession
    queries = vectors.where(is_query)
    width = widest(vectors)
    blocks = -(-queries.count() * 8 * width // QUERY_BYTES)
    schema = f"query_id long, turn long, vec_id long, score {score_type}"
    spark.createDataFrame([], schema).write.parquet(f"{path}/found")
    classes = distinct_vectors(vectors, k)
    classes.write.parquet(f"{path}/vectors")  # grouped once for all blocks
    classes = spark.read.schema(classes.schema).parquet(f"{path}/vectors")
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id", "vector").toArrow()
        sent = spark.sparkContext.broadcast((part.column("vec_id").to_numpy(), matrix(part.column("vector").combine_chunks(), width)))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, points = sent.value
            turns = np.arange(len(ids)) - np.searchsorted(ids, ids)  # tells vectors under one id apart
            parts = [(a, finder(points[a : a + QUERY_STEP])) for a in range(0, len(ids), QUERY_STEP)]
            best = np.full((len(ids), k + 1), -np.inf)  # scores of the best vectors so far
            for batch in batches:
                rows = matrix(batch.column(0), points.shape[1])
                for a, pairs in parts:
                    top = best[a : a + QUERY_STEP]
                    first_ids = batch.column(1).flatten().to_numpy()[batch.column(1).offsets.to_numpy()[:-1] - batch.column(1).offsets[0].as_py()]
                    query, row, score = pairs(rows, first_ids, top[:, -1])
                    kept = best_pairs(query, first_ids[row], score, k + 1)
                    query, row, score = query[kept], row[kept], score[kept]
                    new = np.full((len(top), k + 1), -np.inf)
                    new[query, np.arange(len(query)) - np.searchsorted(query, query)] = score
                    best[a : a + QUERY_STEP] = -np.sort(-np.concatenate([top, new], axis=1), axis=1)[:, : k + 1]
                    named = batch.column(1).take(pa.array(row))
                    times = np.diff(named.offsets.to_numpy())
                    out = [np.repeat(x, times) for x in (ids[a + query], turns[a + query], score)]
                    out.insert(2, named.flatten().to_numpy())
                    same = (points[a + query] == rows[row]).all(axis=1)
                    other = (out[0] != out[2]) | ~np.repeat(same, times)  # a query is not its own neighbour
                    yield pa.RecordBatch.from_arrays([pa.array(c[other]) for c in out[:3]] + [pa.array(out[3][other]).cast(pa.int64() if score_type == "long" else pa.float64())], ["query_id", "turn", "vec_id", "score"])

        classes.mapInArrow(find, schema).write.mode("append").parquet(f"{path}/found")
        sent.destroy()
    rank = F.row_number().over(Window.partitionBy("query_id", "turn").orderBy(F.desc("score"), "vec_id"))
    return spark.read.schema(schema).parquet(f"{path}/found").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
