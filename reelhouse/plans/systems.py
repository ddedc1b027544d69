"""Solve a table of small dense linear systems at once.

Input rows are either whole systems (``system_id, a, b``) or one row per
equation (``system_id, row_idx, coeffs, rhs``).  Each system gets a status,
``ok``, ``singular`` (coefficient rank below its size) or ``invalid``, and
its unique solution when ok.  Singular systems never fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.operators.linalg import solve_systems, systems_from_rows


def solve_linear_systems(systems: DataFrame) -> DataFrame:
    """``(system_id, status, x)`` for each system."""
    if "row_idx" in systems.columns:
        systems = systems_from_rows(systems)
    return solve_systems(systems, "system_id")
