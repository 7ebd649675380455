"""Exact top-k search that rules vectors out by segment statistics, coarse to fine.

Cut two vectors into segments of width w, with means m and deviations s in
each. The squared distance of two segments is at least w((m - m')^2 + (s - s')^2),
so their inner product is at most w(m m' + s s'). Vectors whose bound stays
below the k-th best score so far are out; the rest are bounded again by
shorter segments, and the survivors' scores are computed exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.vectors import PairFinder, search, usable_vectors
from sensorflow.sources.tables import read_table
from sensorflow.workspace import run_dir

#: Numbers of segments, coarse to fine.
RESOLUTIONS = (1, 4, 16)


def segment_statistics(points: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments times the root of their
    width, so that the product of two such rows bounds the inner product."""
    parts = np.array_split(points, min(segments, points.shape[1]), axis=1)
    return np.stack([f(p, axis=1) * np.sqrt(p.shape[1]) for f in (np.mean, np.std) for p in parts], axis=1)


def bounded_pairs(k: int):
    """A finder of each query's best inner products with whole numbers."""

    def prepare(queries: np.ndarray) -> PairFinder:
        width = queries.shape[1]
        levels = [(n, segment_statistics(queries, n)) for n in RESOLUTIONS if n < width]

        def pairs(rows: np.ndarray, ids: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            left = np.arange(len(rows))
            if np.isfinite(least).all():
                for n, bounds in levels:
                    most = bounds @ segment_statistics(rows[left], n).T
                    left = left[(most >= (least - 1e-6 * np.abs(least) - 1e-3)[:, None]).any(axis=0)]
            scores = queries @ rows[left].T  # exact: whole numbers far below 2**53
            if len(left) > k + 1:  # rank equal scores by id, then keep the best
                place = np.empty(len(left))
                place[np.argsort(-ids[left])] = np.arange(len(left))
                best = np.argpartition(-(scores * len(left) + place), k, axis=1)[:, : k + 1]
            else:
                best = np.tile(np.arange(len(left)), (len(queries), 1))
            query, column = np.repeat(np.arange(len(queries)), best.shape[1]), best.ravel()
            found = scores[query, column]
            good = found >= least[query]
            return query[good], left[column[good]], found[good]

        return pairs

    return prepare


def top_inner_products(table: DataFrame, is_query, k: int, scale: int, path: str) -> DataFrame:
    """The k largest inner products of each query with any other vector of
    `table` (vec_id, embedding), whose components x count as floor(scale * x):
    query_id, rank, vec_id, score (long).

    Ties go to the smaller id, and a query with fewer than k others gets them
    all. See `usable_vectors` for the rows that take part. A shorter vector
    counts as if it ended in zeros.
    """
    return search(usable_vectors(table, lambda x: F.floor(x * scale).cast("double")), is_query, k, bounded_pairs(k), "long", path)


def embedding_inner_products(spark: SparkSession, base: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in steps of 1/256."""
    return top_inner_products(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, 5, 256, run_dir(spark, "exact_search"))
