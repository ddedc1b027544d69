"""Least-squares regression, relative residuals and group influence bands."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with every one of ``cols`` non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fit_ols(df: DataFrame, y: str, xs: Sequence[str]) -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no penalty.

    MLlib's normal-equation solver aggregates the Gram matrix of the features
    in one pass (means and centred products, not raw sums, so large values do
    not cancel) and solves the small system on the driver.
    """
    assembled = VectorAssembler(inputCols=list(xs), outputCol="_x").transform(df.select(y, *xs))
    lr = LinearRegression(featuresCol="_x", labelCol=y, solver="normal", regParam=0.0, elasticNetParam=0.0,
                          fitIntercept=True, standardization=False)
    return lr.fit(assembled)


def coefficient_table(spark: SparkSession, model: LinearRegressionModel, xs: Sequence[str]) -> DataFrame:
    """``(term, coefficient)`` with ``intercept`` first."""
    rows = [("intercept", float(model.intercept))] + [(x, float(c)) for x, c in zip(xs, model.coefficients.toArray())]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def predict_linear(df: DataFrame, model: LinearRegressionModel, xs: Sequence[str], out: str = "predicted") -> DataFrame:
    """Add the model's prediction as a native expression (no vector round trip)."""
    expr = F.lit(float(model.intercept))
    for x, c in zip(xs, model.coefficients.toArray()):
        expr = expr + F.col(x) * F.lit(float(c))
    return df.withColumn(out, expr)


def relative_residual(actual: str, predicted: str) -> F.Column:
    """``(actual - predicted) / actual``; NULL when actual is 0."""
    return F.try_divide(F.col(actual) - F.col(predicted), F.col(actual))


def influence_bands(group_means: DataFrame, mean_col: str = "zip_mean") -> DataFrame:
    """Band each group mean against the mean and sample deviation of all group means.

    The first test that holds wins: ``>= mu + sigma`` Very Positive,
    ``>= 0`` Positive, ``>= mu - sigma`` Negative, else Very Negative; NULL
    when sigma is NULL (fewer than two groups).  The two statistics are one
    aggregation pass over the group means and enter the banding as literals.
    """
    stats = group_means.agg(F.avg(mean_col).alias("mu"), F.stddev_samp(mean_col).alias("sigma")).first()
    m = F.col(mean_col)
    mu, sigma = F.lit(stats["mu"]).cast("double"), F.lit(stats["sigma"]).cast("double")
    band = (
        F.when(sigma.isNull(), F.lit(None).cast("string"))
        .when(m >= mu + sigma, "Very Positive")
        .when(m >= 0, "Positive")
        .when(m >= mu - sigma, "Negative")
        .otherwise("Very Negative")
    )
    return group_means.withColumn("band", band)


def correlations(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray]:
    """Number of rows and the correlation matrix of ``cols``, in one pass; a constant column correlates with nothing."""
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    row = df.agg(F.count("*"), *[F.covar_pop(cols[i], cols[j]) for i, j in pairs]).first()
    covariance = np.zeros((len(cols), len(cols)))
    for value, (i, j) in zip(row[1:], pairs):
        covariance[i, j] = covariance[j, i] = value or 0.0
    deviation = np.sqrt(np.diag(covariance))
    scale = np.outer(deviation, deviation)
    return row[0], np.divide(covariance, scale, out=np.zeros_like(scale), where=scale > 0)


def best_predictor_sets(df: DataFrame, y: str, xs: Sequence[str], tie: float = 1e-9) -> list[tuple[int, list[str], float]]:
    """For each number of predictors, the set that explains ``y`` best by least squares: size, names, R squared.

    The rows are read once, for their correlations; every set is then a small
    system in those.  Sets within ``tie`` of the best count as equal, and the
    first by name wins.  Empty if there are no rows or ``y`` is constant.
    """
    names = sorted(xs)
    n, r = correlations(complete_rows(df, [y, *names]), [*names, y])
    if not n or r[-1, -1] == 0:
        return []
    best = []
    for size in range(1, len(names) + 1):
        explained = {}
        for chosen in combinations(range(len(names)), size):
            own, with_y = r[np.ix_(chosen, chosen)], r[list(chosen), -1]
            explained[chosen] = float(with_y @ np.linalg.lstsq(own, with_y, rcond=1e-12)[0])
        most = max(explained.values())
        first = min(chosen for chosen, value in explained.items() if value >= most - tie)
        best.append((size, [names[i] for i in first], explained[first]))
    return best
