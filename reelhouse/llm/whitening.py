"""Whitening embeddings: uncorrelated components of unit variance.

The leading directions come from a Golub-Kahan-Lanczos bidiagonalisation of
the centred rows X.  Every step is one pass over the stored vectors, in which
each task forms its part of u = Xw and of X'u.  Only vectors of the
embedding's length reach the driver.  The long vectors u are never stored:
each is X times a short vector w that the driver knows, so they too are kept
orthogonal by arithmetic on short vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import read_corpus
from reelhouse.session import materialize

COMPONENTS = 8
TINY = 1e-13  # relative size at which a remainder counts as rounding error


@dataclass
class Whitening:
    n: int
    sums: list             # per dimension, in the vectors' own number type
    directions: np.ndarray  # one unit vector per component, by falling variance
    variances: np.ndarray
    total_variance: float


def _matrix(batch: pa.RecordBatch, column: str, size: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _without(v: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``v`` less its parts along an orthonormal basis; twice, as the first pass leaves rounding errors."""
    for _ in range(2 if basis else 0):
        v = v - np.array(basis).T @ (np.array(basis) @ v)
    return v


def bidiagonalise(products: Callable[[np.ndarray], tuple[float, np.ndarray, float]], size: int,
                  wanted: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Leading right singular vectors and values of X, and the sum of all squared values.

    ``products(w)`` returns |Xw|^2, X'Xw and |X|^2.  Steps end when the wanted
    vectors have converged and what X holds outside the directions seen so far
    is too little to hide a larger value, at the latest after ``size`` steps.
    So equal singular values are all found.  Fewer vectors than wanted come
    back if X has a lower rank.
    """
    random = np.random.default_rng(0)
    basis: list[np.ndarray] = []               # right vectors v
    short: list[np.ndarray] = []               # w of each left vector u = Xw
    images: list[np.ndarray] = []              # X'u
    alphas: list[float] = []
    betas: list[float] = []
    total, v = 0.0, None
    while len(basis) < size:
        if v is None:  # a fresh direction from what X holds outside the basis
            start = _without(random.normal(size=size), basis)
            _, image, total = products(start / np.linalg.norm(start))
            image = _without(image, basis)
            if np.linalg.norm(image) <= TINY * total or not total:
                break
            v = image / np.linalg.norm(image)
        w = v
        for _ in range(2 if short else 0):
            w = w - np.array(short).T @ (np.array(images) @ w)
        square, image, total = products(w)
        alpha = float(np.sqrt(square))
        basis.append(v)
        short.append(w / alpha)
        images.append(image / alpha)
        alphas.append(alpha)
        rest = _without(image / alpha, basis)
        beta = float(np.linalg.norm(rest))
        left, values, right = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        if len(values) >= wanted:
            converged = beta * np.abs(left[-1, :wanted]).max() <= TINY * values[0]
            if converged and total - np.square(values).sum() < values[wanted - 1] ** 2:
                break
        v = rest / beta if beta > TINY * values[0] else None
        betas.append(beta if v is not None else 0.0)
    if not basis:
        return np.empty((0, size)), np.empty(0), total
    left, values, right = np.linalg.svd(np.diag(alphas) + np.diag(betas[:len(alphas) - 1], 1))
    return (right @ np.array(basis))[:wanted], values[:wanted], total


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Mean and leading components of ``column``, arrays of one length without nulls; None without rows.

    ``vectors`` should be a stored table, as every step reads it.
    """
    sums = vectors.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(
        F.sum("value").alias("total"), F.count("*").alias("n")).orderBy("at").collect()  # one row per dimension
    if not sums:
        return None
    n, size = sums[0].n, len(sums)
    mean = np.array([row.total / n for row in sums])

    def products(w: np.ndarray) -> tuple[float, np.ndarray, float]:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(size + 2)
            for batch in batches:
                x = _matrix(batch, column, size) - mean
                u = x @ w
                found += [*(u @ x), u @ u, np.square(x).sum()]
            yield pa.RecordBatch.from_pydict({"at": pa.array(range(size + 2), pa.int32()), "value": found})

        rows = vectors.select(column).mapInArrow(multiply, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
        value = np.zeros(size + 2)
        value[[row["at"] for row in rows]] = [row["value"] for row in rows]
        return float(value[size]), value[:size], float(value[size + 1])

    directions, values, total = bidiagonalise(products, size, min(components, size))
    return Whitening(n, [row.total for row in sums], directions, np.square(values) / n, total / n)


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Add ``whitened``: the components of the centred vector, each divided by its deviation."""
    mean = np.array([s / model.n for s in model.sums])
    scaled = (model.directions / np.sqrt(model.variances)[:, None]).T
    names = vectors.columns

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_matrix(batch, column, len(mean)) - mean) @ scaled
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*names, "whitened"])

    return vectors.mapInArrow(project, vectors.withColumn("whitened", F.array(F.lit(0.0))).schema)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors without null or non-finite entries.

    All must have one length: where lengths differ, the most frequent one
    stays (ties: the longest).  Null and empty vectors are left out.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    sound = embeddings.select("vec_id", "embedding").where((F.size("embedding") > 0) & finite)
    usual = sound.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size("embedding") == F.lit(usual.length if usual else 0))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = COMPONENTS) -> DataFrame:
    """The leading whitened components of all embeddings, one row per vector and component.

    Entries are first put on a grid of 1/1024 as whole numbers, so that sums and
    each vector's ``deviation`` from the mean are exact; a deviation beyond 64
    bits is null.  ``explained`` is a component's share of all variance.
    ``identity_error`` tells how far the whitened covariance is from identity.
    """
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("long") + 100_000)
    vectors = materialize(usable_vectors(read_corpus(spark, tables_dir, "embeddings")).select("vec_id", whole.alias("x")), "vectors")
    model = fit_whitening(vectors, "x", components)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows, k = materialize(whiten(vectors, "x", model), "whitened"), len(model.variances)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    covariance = rows.agg(*[F.covar_pop(F.get("whitened", i), F.get("whitened", j)) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs))
    apart = F.zip_with("x", F.array(*[F.lit(s) for s in model.sums]), lambda x, s: (x * F.lit(model.n) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, a: (total + a * a).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return rows.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
