"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import vectors as vector_search
from sensorflow.llm.exact_search import segment_statistics, top_inner_products
from sensorflow.llm.forest_search import nearest_by_cosine

SCHEMA = "vec_id long, embedding array<float>, vector string"


@pytest.fixture(scope="module")
def vectors():
    """Clusters, a vector copied fifty times, repeated rows and vectors that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    points = (centres[rng.integers(0, 6, 1_000)] + rng.normal(size=(1_000, 12)) * 0.4).astype(np.float32)
    points[300:350] = points[300]
    return points


@pytest.fixture(scope="module")
def table(spark, vectors):
    good = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    bad = [(1_010, None, "x"), (1_020, [float("nan")] * 12, "x"), (1_030, [None] * 12, "x"), (1_040, [float("inf")] + [0.0] * 11, "x"), (None, [1.0] * 12, "x")]
    return spark.createDataFrame(good + good[:20] + bad, SCHEMA)


def brute(scores, k, queries):
    out = []
    for q in queries:
        others = [i for i in np.lexsort((np.arange(len(scores)), -scores[q])) if i != q]
        out += [(q, n + 1, int(i)) for n, i in enumerate(others[:k])]
    return out


def test_inner_products_are_exact(table, vectors, folder):
    whole = np.floor(vectors.astype(float) * 256)
    got = top_inner_products(table, F.col("vec_id") % 50 == 0, 5, 256, folder).collect()
    want = brute(whole @ whole.T, 5, range(0, 1_000, 50))
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == want
    assert all(r.score == whole[r.query_id] @ whole[r.vec_id] for r in got)


def test_blocks_of_queries_find_the_same(table, folder, monkeypatch):
    def found(path):
        return sorted(map(tuple, top_inner_products(table, F.col("vec_id") % 50 == 0, 5, 256, path).collect()))

    whole = found(folder)
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 12 * 8 * 6)  # six queries at once
    assert found(folder + "-blocks") == whole


def test_bounds_never_fall_below_the_inner_product(vectors):
    for n in (1, 4, 5):
        stats = segment_statistics(vectors.astype(float), n)
        assert (stats @ stats.T >= vectors.astype(float) @ vectors.astype(float).T - 1e-6).all()


def test_forest_finds_nine_of_ten(table, vectors, folder):
    units = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    got = nearest_by_cosine(table, F.col("vec_id") % 10 == 0, 5, folder).collect()
    want = {(q, i) for q, _, i in brute(np.round(units @ units.T, 12), 5, range(0, 1_000, 10))}
    found = {(r.query_id, r.vec_id) for r in got}
    assert len(got) == 500 and len(found & want) >= 0.9 * len(want)
    assert all(abs(r.score - units[r.query_id] @ units[r.vec_id]) < 1e-12 for r in got)


def test_few_or_no_vectors(spark, folder):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.0], ""), (2, [0.0, 0.0], ""), (3, [1.0, 1.0], "")], SCHEMA)
    assert [(r.vec_id, r.score) for r in top_inner_products(few, F.col("vec_id") == 0, 5, 1, folder).orderBy("rank").collect()] == [(3, 1), (1, 0), (2, 0)]
    assert [r.vec_id for r in nearest_by_cosine(few, F.col("vec_id") == 0, 5, folder + "2").collect()] == [3]
    assert nearest_by_cosine(few.limit(0), F.lit(True), 5, folder + "3").count() == 0
    assert top_inner_products(few.limit(0), F.lit(True), 5, 1, folder + "4").count() == 0


def test_different_vectors_under_one_id_all_take_part(spark, folder):
    rows = [(0, [1.0, 0.0], ""), (0, [0.0, 2.0], ""), (0, [0.0, 2.0], ""), (1, [3.0, 1.0], ""), (1, [1.0, 5.0], ""), (2, [-1.0, -1.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = top_inner_products(table, F.col("vec_id") == 0, 2, 1, folder).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 1, 3), (1, 1, 10), (2, 1, 1), (2, 1, 2)]
    near = nearest_by_cosine(table, F.col("vec_id") == 0, 4, folder + "2").collect()
    assert sorted((r["rank"], r.vec_id) for r in near) == [(1, 1), (1, 1), (2, 1), (2, 1), (3, 0), (3, 0), (4, 2), (4, 2)]
