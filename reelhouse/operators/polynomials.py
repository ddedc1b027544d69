"""Series numbering, least-squares polynomial fits and their evaluation.

Fits use the Chebyshev basis ``T_k(2x - 1)`` on x in [0, 1].  On evenly
spread points its Gram matrix stays well conditioned at 20 terms, where the
monomial basis is hopeless (condition numbers near 1e14 before squaring), so
fitted values are stable even when monomial coefficients are not.

One pass over the readings accumulates the 20-term normal equations per
series (NumPy inside each task, then an element-wise sum across tasks); the
settings with fewer terms are leading blocks of the same matrices.  The small
systems are then solved in parallel by ``reelhouse.operators.linalg``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from numpy.polynomial import chebyshev as C
from numpy.polynomial import polynomial as P
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.linalg import solve_systems
from reelhouse.operators.ordering import running_totals


def series_axis(readings: DataFrame, series: str = "series_id", order: Sequence[str] = ("seq", "y"),
                axis: str = "unit") -> DataFrame:
    """Number each series' readings ``i = 0..n-1`` in ``order``; add ``n`` and ``x``.

    ``axis="unit"`` gives ``x = i / (n - 1)`` (0 for a single reading);
    ``axis="reciprocal"`` gives ``x = floor(n / i)`` and leaves out ``i = 0``.

    No window spans a whole series: a range-partitioned running count gives
    each row its global position, and the per-series start is subtracted, so
    one series holding a third of all readings is numbered by many tasks.
    """
    counted = readings.withColumn("_one", F.lit(1).cast("long"))
    pos = running_totals(counted, [F.col(series), *[F.col(c) for c in order]], ["_one"])
    sizes = readings.groupBy(series).agg(F.count(F.lit(1)).alias("n"))
    starts = running_totals(sizes, [F.col(series)], ["n"]).select(series, "n", (F.col("cum_n") - F.col("n")).alias("_start"))
    out = pos.join(starts, series).withColumn("i", (F.col("cum__one") - F.col("_start") - 1).cast("int"))
    out = out.drop("_one", "cum__one", "_start")
    if axis == "reciprocal":
        return out.where(F.col("i") > 0).withColumn("x", F.floor(F.col("n") / F.col("i")).cast("double"))
    if axis != "unit":
        raise ValueError(f"unknown axis {axis!r}; expected 'unit' or 'reciprocal'")
    x = F.when(F.col("n") > 1, F.col("i") / (F.col("n") - 1)).otherwise(F.lit(0.0))
    return out.withColumn("x", x)


def chebyshev_value(coeffs: Column, terms: Column, x: Column) -> Column:
    """``sum_k c_k T_k(2x - 1)`` as a native expression (``T_k(t) = cos(k acos t)`` on [-1, 1])."""
    t = F.least(F.greatest(2 * x - 1, F.lit(-1.0)), F.lit(1.0))
    return F.aggregate(
        F.sequence(F.lit(0), terms - 1), F.lit(0.0),
        lambda acc, k: acc + F.element_at(coeffs, k + 1) * F.cos(k * F.acos(t)),
    )


GRAM = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("gram", T.ArrayType(T.DoubleType())), T.StructField("rhs", T.ArrayType(T.DoubleType())),
])


def normal_equations(axis: DataFrame, max_terms: int, series: str = "series_id") -> DataFrame:
    """Per series, ``n``, the ``max_terms``-square Gram matrix (flattened) and right-hand side.

    Tasks read their rows sorted by series and pass a series on as soon as it
    ends, so they hold one series' sums at a time, however many they see.
    """

    def rows(sums: list[list]) -> pd.DataFrame:
        return pd.DataFrame({"series_id": [s[0] for s in sums], "n": [s[1] for s in sums],
                             "gram": [s[2].ravel() for s in sums], "rhs": [s[3] for s in sums]})

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: list = []
        for pdf in batches:
            ended = []
            for sid, g in pdf.groupby(series, sort=False):
                if not current or current[0] != sid:
                    ended += [current] if current else []
                    current = [int(sid), 0, np.zeros((max_terms, max_terms)), np.zeros(max_terms)]
                phi = C.chebvander(2 * g["x"].to_numpy(float) - 1, max_terms - 1)
                current[1] += len(g)
                current[2] += phi.T @ phi
                current[3] += phi.T @ g["y"].to_numpy(float)
            if ended:
                yield rows(ended)
        if current:
            yield rows([current])

    sorted_rows = axis.select(F.col(series).cast("long").alias(series), "x", "y").where(F.col(series).isNotNull()).sortWithinPartitions(series)
    parts = sorted_rows.mapInPandas(partial, GRAM)
    size = max_terms * max_terms
    flat = parts.select(
        "series_id", "n",
        F.posexplode(F.concat("gram", "rhs")).alias("pos", "v"),
    )
    # Each task's reading count rides along on its first element only, so one
    # aggregation sums both and the per-task accumulation runs once.
    summed = flat.groupBy("series_id", "pos").agg(
        F.sum("v").alias("v"), F.sum(F.when(F.col("pos") == 0, F.col("n"))).alias("n")
    )
    gathered = summed.groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("_e"), F.sum("n").alias("n")
    )
    values = F.transform("_e", lambda e: e["v"])
    return gathered.select(
        "series_id", "n", F.slice(values, 1, size).alias("gram"), F.slice(values, size + 1, max_terms).alias("rhs")
    )


def fit_polynomials(axis: DataFrame, terms: Sequence[int] = (5, 10, 15, 20), series: str = "series_id") -> DataFrame:
    """Least-squares Chebyshev coefficients per series and setting.

    Returns ``(series_id, terms, status, coeffs)``; settings with more terms
    than readings are left out.
    """
    top = max(terms)
    eq = normal_equations(axis, top, series)
    settings = eq.withColumn("terms", F.explode(F.array(*[F.lit(int(t)) for t in terms])))
    settings = settings.where(F.col("n") >= F.col("terms"))
    a = F.transform(F.sequence(F.lit(0), F.col("terms") - 1),
                    lambda r: F.slice("gram", r * top + 1, F.col("terms")))
    systems = settings.select(
        F.concat_ws(":", F.col("series_id").cast("string"), F.col("terms").cast("string")).alias("system_id"),
        "series_id", "terms", a.alias("a"), F.slice("rhs", 1, F.col("terms")).alias("b"),
    )
    solved = solve_systems(systems, "system_id", keep=["series_id", "terms"])
    return solved.select("series_id", "terms", "status", F.col("x").alias("coeffs"))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def chebyshev_to_monomial(coeffs: pd.Series) -> pd.Series:
    """Monomial coefficients in x, constant term first, of ``sum c_k T_k(2x - 1)``."""
    out = []
    for c in coeffs:
        if c is None:
            out.append(None)
            continue
        in_t = C.cheb2poly(np.asarray(c, dtype=float))
        poly = P.Polynomial(in_t)(P.Polynomial([-1.0, 2.0]))
        out.append(np.pad(poly.coef, (0, len(c) - len(poly.coef))).tolist())
    return pd.Series(out)


def evaluate_on_grid(fits: DataFrame, points: int = 101) -> DataFrame:
    """Each fitted polynomial at ``points`` evenly spaced x in [0, 1]."""
    k = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k")
    grid = fits.select("series_id", "terms", "coeffs", k)
    x = F.col("k") / F.lit(max(points - 1, 1))
    return grid.select(
        "series_id", "terms", F.col("k").cast("int").alias("k"), x.alias("x"),
        chebyshev_value(F.col("coeffs"), F.col("terms"), x).alias("value"),
    )
