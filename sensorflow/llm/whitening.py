"""Whitening of embeddings: principal components of a table of any size, scaled to unit variance.

The leading components are found by the Jacobi-Davidson method. The covariance
matrix is never formed: each step multiplies it with a few directions, in one
pass over the vectors, in which each task centres its own and adds up their
share. The driver keeps a small space of directions, takes the best estimates
in it (Rayleigh-Ritz), and widens it by a correction for each estimate that is
not yet exact, from a few MINRES steps on the projected correction equation.
Components are locked once their residual is down to rounding.

Vectors are compared in whole steps of 1/256, so that sums over them are exact
and equal vectors count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.vectors import matrix, widest
from sensorflow.sources.tables import read_table
from sensorflow.workspace import run_dir

#: MINRES steps of a correction; the directions that the search space may hold; and the residual, relative to the largest
#: eigenvalue, at which a component is exact in double precision.
INNER_STEPS = 3
MOST_DIRECTIONS = 48
ROUNDING = 64 * np.finfo(float).eps
MOST_ROUNDS = 500

WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def in_steps(table: DataFrame) -> DataFrame:
    """vec_id and vector, the components in whole steps of 1/256 rounded down.

    Rows whose vector is null or holds null or non-finite components are left
    out; shorter vectors end in zeros.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    rows = table.where("embedding is not null").where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("vector"))
    missing = F.array_repeat(F.lit(0).cast("long"), widest(rows) - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", missing))


def covariance_times(vectors: DataFrame, n: int, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The covariance matrix of the n `vectors` times the columns of `directions`."""
    names = [f"d{j}" for j in range(directions.shape[1])]

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(directions.shape)
        for batch in batches:
            centred = matrix(batch.column(0), len(mean)) - mean
            total += centred.T @ (centred @ directions)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean))), *map(pa.array, total.T)], ["row", *names])

    schema = ", ".join(["row long", *(f"{c} double" for c in names)])
    rows = vectors.select("vector").mapInArrow(share, schema).groupBy("row").agg(*(F.sum(c) for c in names)).collect()  # a row a dimension
    return np.array(sorted(map(tuple, rows)), float).reshape(-1, len(names) + 1)[:, 1:] / n


def _correction(times: Callable[[np.ndarray], np.ndarray], values: np.ndarray, residuals: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Approximate solutions t of P(A - value)P t = -residual for each estimate,
    where P projects out the `known` directions. MINRES takes the t with the
    least residual in a Krylov space; all estimates share each product."""
    project = lambda t: t - known @ (known.T @ t)
    tiny = np.finfo(float).tiny
    start = project(-residuals)
    size = np.linalg.norm(start, axis=0)
    space = [start / np.maximum(size, tiny)]
    inner = np.zeros((len(values), INNER_STEPS + 1, INNER_STEPS))
    for j in range(INNER_STEPS):
        t = project(times(space[j]) - values * space[j])
        for _ in range(2):  # the second time for what rounding left
            for i, s in enumerate(space):
                part = (s * t).sum(axis=0)
                inner[:, i, j] += part
                t = t - s * part
        inner[:, j + 1, j] = np.linalg.norm(t, axis=0)
        space.append(t / np.maximum(inner[:, j + 1, j], tiny))
    goal = np.eye(INNER_STEPS + 1)[0]
    weights = [np.linalg.lstsq(m, s * goal, rcond=None)[0] for m, s in zip(inner, size)]
    return sum(s * w for s, w in zip(space, np.transpose(weights)))


def _new_directions(directions: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal columns that add to `known` what `directions` have beyond it."""
    for _ in range(2):
        directions = directions / np.maximum(np.linalg.norm(directions, axis=0), np.finfo(float).tiny)
        directions = directions - known @ (known.T @ directions)
    q, r = np.linalg.qr(directions)
    q = q[:, np.abs(np.diag(r)) > 1e-10]
    return np.linalg.qr(q - known @ (known.T @ q))[0]


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix without negative ones,
    falling, and their unit eigenvectors as columns; `times` multiplies the
    matrix with columns."""
    k = min(k, width)
    locked, values, largest = np.zeros((width, 0)), np.zeros(0), 0.0
    space = np.linalg.qr(np.random.default_rng(0).normal(size=(width, k)))[0]
    product = times(space)
    for _ in range(MOST_ROUNDS):
        ritz, turn = np.linalg.eigh((space.T @ product + product.T @ space) / 2)
        keep = turn[:, ::-1][:, : MOST_DIRECTIONS - k]
        space, product, ritz = space @ keep, product @ keep, ritz[::-1]
        largest = max(largest, ritz[0])
        open_ = k - len(values)
        residuals = product[:, :open_] - space[:, :open_] * ritz[:open_]
        residuals -= locked @ (locked.T @ residuals)
        exact = np.linalg.norm(residuals, axis=0) <= ROUNDING * largest
        done = int(np.argmin(np.append(exact, False)))  # in order, so that no larger one is passed over
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        if len(values) == k:
            return values, locked
        estimates = space[:, done:open_]
        better = _correction(times, ritz[done:open_], residuals[:, done:], np.hstack([locked, estimates]))
        space, product = space[:, done:], product[:, done:]
        new = _new_directions(better, np.hstack([locked, space]))
        space, product = np.hstack([space, new]), np.hstack([product, times(new)])
    raise ArithmeticError(f"components are not exact after {MOST_ROUNDS} rounds")


def whiten(table: DataFrame, path: str, components: int = 4) -> DataFrame:
    """One row per usable row of `table` (vec_id, embedding) and leading component.

    Columns: vec_id, component (from 1), n (distinct vectors), deviation (the
    squared distance from their mean, times n squared, exact), whitened (the
    place along the component in standard deviations), explained (the
    component's share of all variance), identity_error (how far the distinct
    vectors' whitened covariance is from the identity at most).

    Repeated rows and ids all stay, but equal vectors count once in all
    statistics. Components without variance are left out, so a table with fewer
    than two distinct vectors gives no rows. The distinct vectors are written
    under `path`, a new shared folder.
    """
    spark = table.sparkSession
    rows = in_steps(table)
    rows.select("vector").distinct().write.parquet(path)
    fit = spark.read.schema("vector array<long>").parquet(path)
    n = fit.count()
    entries = fit.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col"), F.var_pop("col")).orderBy("pos").collect()  # a row a dimension
    sums = np.array([s for _, s, _ in entries], np.int64)
    variance = sum(v for _, _, v in entries)
    if not variance:
        return spark.createDataFrame([], WHITENED)
    mean = sums / n
    values, directions = leading_eigenvectors(lambda d: covariance_times(fit, n, mean, d), len(mean), components)
    varied = values > ROUNDING * variance
    values, directions = values[varied], directions[:, varied]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance_times(fit, n, mean, scaled) - np.eye(len(values))).max())
    k = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1), len(mean))
            gaps = n * vectors.astype(np.int64) - sums
            if (gaps.astype(float) ** 2).sum(axis=1).max(initial=0) < 2.0**62:
                deviation = pa.array((gaps**2).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(sum(g * g for g in row)) for row in gaps.tolist()], pa.decimal128(38, 0))
            each = np.repeat(np.arange(len(vectors)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(vectors))),
                    pa.array(np.full(len(each), n)),
                    deviation.take(pa.array(each)),
                    pa.array(((vectors - mean) @ scaled).ravel()),
                    pa.array(np.tile(values / variance, len(vectors))),
                    pa.array(np.full(len(each), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every stored embedding along the four leading components; a deviation too large for 64 bits is null."""
    whitened = whiten(read_table(spark, base, "embeddings"), path or run_dir(spark, "whitening"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
