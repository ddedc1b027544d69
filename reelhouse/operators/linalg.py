"""Batched solution of many small dense linear systems.

A system is one row: ``a`` (an n-by-n matrix as an array of rows) and ``b``.
Rows are solved per Arrow batch with NumPy inside Spark tasks, so a table of
a billion small systems is spread over the cluster like any other table.  A
singular (rank-deficient) system gets ``status = 'singular'`` and no
solution; a malformed one gets ``'invalid'``.  Neither fails the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOLUTION = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("x", T.ArrayType(T.DoubleType())),
])


def _as_arrays(a, b) -> tuple[np.ndarray, np.ndarray] | None:
    """Matrix and right-hand side of one system, or None if it is malformed."""
    if a is None or b is None:
        return None
    try:
        m, v = np.array([list(r) for r in a], dtype=float), np.array(list(b), dtype=float)
    except (TypeError, ValueError):
        return None
    well_formed = len(v) > 0 and m.shape == (len(v), len(v)) and np.isfinite(m).all() and np.isfinite(v).all()
    return (m, v) if well_formed else None


def solve_batch(a: Iterable, b: Iterable) -> list[tuple[str, list[float] | None]]:
    """Status and solution of each system ``a[i] x = b[i]``; systems of one size are solved together."""
    systems = [_as_arrays(ai, bi) for ai, bi in zip(a, b)]
    out: list[tuple[str, list[float] | None]] = [("invalid", None)] * len(systems)
    by_size: dict[int, list[int]] = {}
    for i, system in enumerate(systems):
        if system is not None:
            by_size.setdefault(len(system[1]), []).append(i)
    for n, members in by_size.items():
        places = np.array(members)
        m, v = np.stack([systems[i][0] for i in members]), np.stack([systems[i][1] for i in members])
        full = np.linalg.matrix_rank(m) == n
        for i in places[~full]:
            out[i] = ("singular", None)
        for i, x in zip(places[full], np.linalg.solve(m[full], v[full][..., None])[..., 0].tolist()):
            out[i] = ("ok", x)
    return out


def solve_systems(systems: DataFrame, key: str = "system_id", a: str = "a", b: str = "b",
                  keep: Sequence[str] = ()) -> DataFrame:
    """``(key, *keep, status, x)`` for each system row.

    ``keep`` columns pass through unchanged, so callers need not join the
    solutions back to their systems (which would compute the systems twice).
    """
    carried = [key, *keep]
    out_schema = T.StructType([T.StructField(c, systems.schema[c].dataType) for c in carried] + SOLUTION.fields)

    def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            solved = solve_batch(pdf[a], pdf[b])
            out = pdf[carried].copy()
            out["status"] = [s for s, _ in solved]
            out["x"] = [x for _, x in solved]
            yield out

    return systems.select(*carried, a, b).mapInPandas(solve_batches, out_schema)


def systems_from_rows(rows: DataFrame, key: str = "system_id") -> DataFrame:
    """Gather ``(key, row_idx, coeffs, rhs)`` rows into one system row per key.

    A system has as many rows as unknowns, so each group is bounded by the
    system size, not by the table.
    """
    gathered = rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("row_idx", "coeffs", "rhs"))).alias("_r"))
    return gathered.select(
        key, F.transform("_r", lambda r: r["coeffs"]).alias("a"), F.transform("_r", lambda r: r["rhs"]).alias("b")
    )
