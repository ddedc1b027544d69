"""Keyed table maintenance: keep-first, insert-if-new, update-by-key, key checks.

Parquet tables take no UPDATE, MERGE or constraints, so each operation
returns the new state of the target as a DataFrame; the caller writes it as a
new snapshot (see ``reelhouse.sources.snapshots``) and never over its input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def first_per_key(df: DataFrame, key: str | Sequence[str], order_by: str | Sequence[str]) -> DataFrame:
    """One row per key: the one smallest by ``order_by``, then by the rest.

    Done as ``min`` over a struct rather than a window, so the work is a
    map-side partial aggregation: a key that holds a third of all rows is
    pre-reduced in every task instead of being sorted in one.
    """
    keys, order = _cols(key), _cols(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def insert_new_keys(target: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Insert ``rows`` whose key is not in ``target``; existing rows win.

    ``rows`` must hold at most one row per key (use ``first_per_key``).  Running
    the insert again with the same rows adds nothing.
    """
    keys = _cols(key)
    fresh = rows.select(*target.columns).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh)


def update_by_key(target: DataFrame, updates: DataFrame, key: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Set ``cols`` on target rows whose key has an update; others keep theirs.

    Not an upsert: updates for keys the target lacks vanish.  ``updates`` must
    hold at most one row per key.
    """
    keys = _cols(key)
    upd = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_matched", F.lit(True))
    joined = target.join(upd, keys, "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def add_nullable_column(df: DataFrame, name: str, dtype: T.DataType | str) -> DataFrame:
    """Add column ``name``; existing rows read NULL until it is set."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def foreign_key_violations(
    child: DataFrame, child_col: str | Column, parent: DataFrame, parent_col: str, label: str | None = None
) -> DataFrame:
    """Distinct dangling child values and how many child rows carry each.

    NULL child values reference nothing and are not violations.  The child
    side is counted per value before the anti join, so a hot value crosses the
    shuffle as one partial count per task.
    """
    c = F.col(child_col) if isinstance(child_col, str) else child_col
    counts = child.select(c.alias("child_key")).where(F.col("child_key").isNotNull()).groupBy("child_key").count()
    parents = parent.select(F.col(parent_col).alias("child_key"))
    out = counts.join(parents, "child_key", "left_anti").select(
        F.col("child_key").cast("string").alias("child_key"), F.col("count").alias("n_rows")
    )
    if label is not None:
        out = out.select(F.lit(label).alias("fk"), "child_key", "n_rows")
    return out


def row_count(df: DataFrame, name: str) -> DataFrame:
    """One-row table ``(table_name, n_rows)``, a post-load check."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")


def keep_if_parent_exists(rows: DataFrame, parent: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows whose key appears in ``parent`` (a semi join: never multiplies rows)."""
    keys = _cols(on)
    return rows.join(parent.select(*keys), keys, "left_semi")


def conform_to_schema(df: DataFrame, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Add ``reject_reason``: the first rule whose test holds for the row, else NULL.

    ``rules`` is an ordered list of ``(reason, column, failing test)``, built
    with ``too_long``, ``out_of_int_range`` and ``is_missing`` or any Column.
    Rows are checked one by one, so a bad row is rejected alone and the load
    goes on with the rest.
    """
    reason = F.lit(None).cast("string")
    for name, _, test in reversed(list(rules)):
        reason = F.when(test, F.lit(name)).otherwise(reason)
    return df.withColumn("reject_reason", reason)


def too_long(col: str, max_chars: int) -> Column:
    """Text longer than ``max_chars`` code points (a ``varchar(n)`` limit)."""
    return F.coalesce(F.length(col) > max_chars, F.lit(False))


def out_of_int_range(col: str, bits: int = 32) -> Column:
    """A number that does not fit a signed integer of ``bits`` bits."""
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    return F.coalesce((F.col(col) < F.lit(lo)) | (F.col(col) > F.lit(hi)), F.lit(False))


def is_missing(col: str) -> Column:
    """A NULL key."""
    return F.col(col).isNull()
