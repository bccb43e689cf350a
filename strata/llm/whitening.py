"""Whitening vectors along the leading principal components of all of them.

The components come from a block Jacobi-Davidson iteration. It never forms the
covariance matrix: Spark multiplies the centred vectors with a few columns at a
time and sums the products. The driver holds those columns only, as many as the
search space is wide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored
from strata.operators.batches import matrix, sum_over
from strata.sources.tables import read_table

#: Offset that makes the integer entries positive, and the size from which a component counts as not finite.
OFFSET, TOO_LARGE = 1_000_000, 2.0 ** 40
#: Residual, relative to the largest eigenvalue, at which a component is done.
RESIDUAL = 1e-14
INNER_STEPS, MAX_ROUNDS = 4, 200
Product = Callable[[np.ndarray], np.ndarray]


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id and x, each component c as floor(scale * c) + OFFSET.

    Rows stay as often as they occur. Left out are null and empty vectors,
    those with a null, NaN or infinite component or one of 2**40 or more, and
    those of another length than most have (ties: the longer).
    """
    c = F.col("embedding").cast("array<double>")
    bad = F.exists(c, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) >= TOO_LARGE))
    usable = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), c.alias("c")).filter((F.size("c") > 0) & ~bad)
    lengths = usable.groupBy(F.size("c").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    x = F.transform("c", lambda v: F.floor(v * scale).cast("long") + OFFSET)
    return usable.filter(F.size("c") == (lengths["size"] if lengths else 0)).select("vec_id", x.alias("x"))


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part`` over all vectors, a matrix of them at a time; None without vectors."""
    return sum_over(vectors.select("x"), lambda batch: part(matrix(batch, "x")))


def _orthonormal(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``basis``."""
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        columns = columns - basis @ (basis.T @ columns)
        left, size, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, size > 1e-10]
    return columns


def corrections(product: Product, ritz: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int = INNER_STEPS) -> np.ndarray:
    """Approximate solutions t of (I - UU')(A - value)(I - UU') t = -residual, U the Ritz vectors.

    One MINRES recurrence per column; all columns share each product with A.
    """
    project = lambda y: y - ritz @ (ritz.T @ y)
    tiny = np.finfo(float).tiny
    before, now = np.zeros_like(residuals), project(-residuals)
    beta = np.linalg.norm(now, axis=0)
    now = now / np.maximum(beta, tiny)
    answer, step_1, step_2 = np.zeros_like(now), np.zeros_like(now), np.zeros_like(now)
    cos_1 = cos_2 = np.ones(len(values))
    sin_1 = sin_2 = np.zeros(len(values))
    left, last_beta = beta, np.zeros(len(values))
    for _ in range(steps):
        following = project(product(now) - now * values) - before * last_beta
        alpha = (now * following).sum(axis=0)
        following = following - now * alpha
        next_beta = np.linalg.norm(following, axis=0)
        # Rotate the new column of the tridiagonal matrix into triangular form.
        third, turned = sin_2 * last_beta, cos_2 * last_beta
        second, diagonal = cos_1 * turned + sin_1 * alpha, cos_1 * alpha - sin_1 * turned
        length = np.maximum(np.hypot(diagonal, next_beta), tiny)
        cos, sin = diagonal / length, next_beta / length
        step = (now - step_1 * second - step_2 * third) / length
        answer = answer + step * (cos * left)
        left = -sin * left
        before, now, last_beta = now, following / np.maximum(next_beta, tiny), next_beta
        step_2, step_1, cos_2, sin_2, cos_1, sin_1 = step_1, step, cos_1, sin_1, cos, sin
    return answer


def leading_components(product: Product, size: int, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix.

    ``product`` multiplies the ``size`` x ``size`` matrix with some columns.
    Each round takes the best approximations the search space holds, locks
    those whose residual is at rounding level, and widens the space by a
    correction for each of the others. A space of more than four times ``k``
    columns restarts from the best of them.
    """
    k = min(k, size)
    basis = _orthonormal(np.random.default_rng(seed).standard_normal((size, k)), np.zeros((size, 0)))
    image = product(basis)
    for _ in range(MAX_ROUNDS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, ritz_image = basis @ turn[:, :k], image @ turn[:, :k]
        residuals = ritz_image - ritz * values[:k]
        open_ = np.linalg.norm(residuals, axis=0) > RESIDUAL * size ** 0.5 * max(values[0], np.finfo(float).tiny)
        if not open_.any() or basis.shape[1] == size:
            return values[:k], ritz
        if basis.shape[1] + open_.sum() > max(4 * k, k + 16) and basis.shape[1] > 2 * k:
            basis, image = basis @ turn[:, :2 * k], image @ turn[:, :2 * k]
        wider = _orthonormal(corrections(product, ritz, values[:k][open_], residuals[:, open_]), basis)
        if not wider.shape[1]:
            return values[:k], ritz
        basis, image = np.c_[basis, wider], np.c_[image, product(wider)]
    raise RuntimeError("the principal components did not converge")


def whitened_vectors(embeddings: DataFrame, k: int = 32, scale: int = 64) -> DataFrame:
    """Each vector's coordinates on the ``k`` leading components, scaled to variance 1.

    Vectors count as integers, see ``whole_vectors``. Returns one row per vector
    and component (from 1, by falling variance): vec_id, component, n (vectors),
    deviation (squared distance from the mean times n squared, exact), whitened,
    explained (share of the total variance) and identity_error, the largest
    deviation of the whitened coordinates' covariance from the identity. Null
    and repeated ids are kept. Components without variance can't be scaled and
    are left out, so equal vectors, a single one or none give no rows.
    """
    spark = embeddings.sparkSession
    layout = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    vectors = stored(whole_vectors(embeddings, scale), "vectors")
    sums = summed(vectors, lambda x: np.r_[len(x), x.sum(axis=0)])
    if sums is None:
        return spark.createDataFrame([], layout)
    n, sums = int(sums[0]), sums[1:]
    # The whole part of the mean goes first, so that no digits are lost.
    mean, rest = sums // n, sums % n
    centred = lambda x: (x - mean) - rest / n
    trace = float(summed(vectors, lambda x: np.array([np.square(centred(x)).sum()]))[0]) / n

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ columns)
        return summed(vectors, part) / n

    values, components = leading_components(product, len(sums), k) if trace else (np.zeros(0), np.zeros((len(sums), 0)))
    varies = values > 1e-12 * trace
    values, components = values[varies], components[:, varies]
    if not len(values):
        return spark.createDataFrame([], layout)
    whiten = lambda x: centred(x) @ components / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        y = whiten(x)
        return np.r_[y.T @ y, [y.sum(axis=0)]]

    found = summed(vectors, moments) / n
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(values))).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = len(values)
        for batch in batches:
            x = matrix(batch, "x")
            away = x - mean
            fits = (n * (float(np.abs(away).max(initial=0)) + 1)) ** 2 * len(sums) < 2.0 ** 62
            squares = np.square(n * (away if fits else away.astype(object)) - rest).sum(axis=1).tolist()
            own = np.repeat(np.arange(len(x)), m)
            deviation = pa.array(map(Decimal, squares), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(own)), pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), len(x))), pa.array(np.full(len(own), n)),
                 deviation.take(pa.array(own)), pa.array(whiten(x).ravel()), pa.array(np.tile(values / trace, len(x))), pa.array(np.full(len(own), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(rows, layout)


def whitened_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return whitened_vectors(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
