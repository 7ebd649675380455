"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

Each level of a tree projects on a random direction and cuts every node at its
median there. A query visits cells of all trees in the order of one shared
priority queue: by how far outside a cell it lies, summed over the cuts.
What the visited leaves hold is compared exactly.

The forest is fitted on a bounded sample and every vector is put in its leaves.
How many leaves to visit is measured on the sample, as those that hold the
wished share of its true neighbours: few where vectors form clusters, about
half of all where they hardly do.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.vectors import PairFinder, best_pairs, matrix, search, usable_vectors, widest
from sensorflow.sources.tables import read_table
from sensorflow.workspace import run_dir

#: About so many vectors shape the trees.
SAMPLE_ROWS = 20_000
TREES = 4
LEAF_ROWS = 128
RECALL = 0.97


def _unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


class ProjectionForest:
    """Trees over unit vectors, and the number of leaves that a query visits."""

    def __init__(self, sample: np.ndarray, k: int, recall: float = RECALL, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.depth = max(0, int(np.log2(max(1, len(sample) / LEAF_ROWS))))
        self.directions = rng.normal(size=(TREES, self.depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = [[np.zeros(1 << level) for level in range(self.depth)] for _ in range(TREES)]
        for tree in range(TREES):
            leaf = np.zeros(len(sample), np.int64)
            for level in range(self.depth):
                at = sample @ self.directions[tree, level]
                for node in range(1 << level):
                    self.cuts[tree][level][node] = np.median(at[leaf == node]) if (leaf == node).any() else 0.0
                leaf = 2 * leaf + (at > self.cuts[tree][level][leaf])
        self.visits = TREES << self.depth
        self.visits = self._needed(sample, k, recall, rng)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point in each tree."""
        out = np.zeros((TREES, len(points)), np.int64)
        for tree in range(TREES):
            for level in range(self.depth):
                out[tree] = 2 * out[tree] + (points @ self.directions[tree, level] > self.cuts[tree][level][out[tree]])
        return out

    def queue(self, queries: np.ndarray) -> np.ndarray:
        """All trees' leaves in the order in which each query visits them, as tree * leaves + leaf."""
        outside = []
        for tree in range(TREES):
            far = np.zeros((len(queries), 1))
            for level in range(self.depth):
                beyond = (queries @ self.directions[tree, level])[:, None] - self.cuts[tree][level]
                far = np.stack([far + np.maximum(beyond, 0) ** 2, far + np.minimum(beyond, 0) ** 2], axis=2).reshape(len(queries), -1)
            outside.append(far)
        return np.argsort(np.concatenate(outside, axis=1), axis=1, kind="stable")

    def _needed(self, sample: np.ndarray, k: int, recall: float, rng: np.random.Generator) -> int:
        """The visits after which queries from the sample have found `recall` of their k nearest there."""
        chosen = rng.choice(len(sample), min(len(sample), 500), replace=False)
        near = sample[chosen] @ sample.T
        near[np.arange(len(chosen)), chosen] = -np.inf
        best = np.argsort(-near, axis=1)[:, :k]
        turn = np.argsort(self.queue(sample[chosen]), axis=1)  # when each leaf's turn comes
        held = self.leaves(sample)[:, best] + (np.arange(TREES) << self.depth)[:, None, None]
        first = np.take_along_axis(turn[None], held, axis=2).min(axis=0)
        return int(np.quantile(first, recall)) + 1


def leaf_pairs(forest: ProjectionForest, k: int):
    """A finder of each query's best cosines among the vectors in the leaves it visits."""

    def prepare(queries: np.ndarray) -> PairFinder:
        units = _unit(queries)
        visited = np.zeros((len(queries), TREES << forest.depth), bool)
        np.put_along_axis(visited, forest.queue(units)[:, : forest.visits], True, axis=1)

        def pairs(rows: np.ndarray, ids: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            points = _unit(rows)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for tree, leaf_of in enumerate(forest.leaves(points)):
                order = np.argsort(leaf_of, kind="stable")
                edges = np.searchsorted(leaf_of[order], np.arange((1 << forest.depth) + 1))
                for leaf in np.flatnonzero(np.diff(edges)):
                    inside = order[edges[leaf] : edges[leaf + 1]]
                    asking = np.flatnonzero(visited[:, (tree << forest.depth) + leaf])
                    near = units[asking] @ points[inside].T
                    floor = least[asking] - 1e-12
                    if len(inside) > k + 1:
                        floor = np.maximum(floor, np.partition(near, -k - 1, axis=1)[:, -k - 1] - 1e-12)
                    query, column = np.nonzero(near >= floor[:, None])
                    found.append((asking[query], inside[column], near[query, column]))
            query, row, score = (np.concatenate(x) for x in zip(*found))
            _, once = np.unique(query * len(rows) + row, return_index=True)  # a vector may come from several trees
            once = once[best_pairs(query[once], ids[row[once]], np.round(score[once], 12), k + 1)]
            query, row = query[once], row[once]
            exact = (queries[query] * rows[row]).sum(axis=1) / (np.linalg.norm(queries, axis=1)[query] * np.linalg.norm(rows, axis=1)[row])
            return query, row, exact

        return pairs

    return prepare


def nearest_by_cosine(table: DataFrame, is_query: Column, k: int, path: str, recall: float = RECALL) -> DataFrame:
    """About the k nearest other vectors of `table` (vec_id, embedding) to each query by cosine:
    query_id, rank, vec_id, score (the exact cosine).

    Ties go to the smaller id, and a query with fewer than k others gets them
    all. Zero vectors take no part, nor do the rows that `usable_vectors`
    leaves out.
    """
    vectors = usable_vectors(table, lambda x: x).where(F.exists("vector", lambda x: x != 0))
    n = vectors.count()
    spread = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = vectors.where(spread < SAMPLE_ROWS / max(n, 1)).select("vector").toArrow().column("vector").combine_chunks()
    forest = ProjectionForest(_unit(matrix(sample, widest(vectors))), k, recall) if len(sample) else None
    return search(vectors, is_query, k, leaf_pairs(forest, k), "double", path)


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest neighbours by cosine of every fiftieth embedding."""
    return nearest_by_cosine(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, 5, run_dir(spark, "forest_search"))
