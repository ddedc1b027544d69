"""Running sums over groups of any size, with windows of bounded size.

A window over a group puts the whole group into one task.  Here each group is
first cut into cells that follow the sort order, the cells' totals give every
cell its starting value, and windows run inside cells only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELL_ROWS = 50_000


def sum_before(rows: DataFrame, group: str, cell: Column, order: Sequence[str | Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that sort before this one.

    ``group`` must not be null.  ``cell`` must be a number that rises with the
    order, so that sorting by (cell, order) is the order meant; ``rows`` should
    be a stored table, as it is read twice.
    """
    placed = rows.withColumn("_cell", cell).withColumn("_value", value)
    totals = placed.groupBy(group, "_cell").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)  # one row per cell
    starts = totals.select(group, "_cell", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(starts, [group, "_cell"]).withColumn(
        name, F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0))).select(*rows.columns, name)


def random_cell(key: Column, rows: int) -> Column:
    """A cell for uniformly random 64-bit keys that rises with the key and holds about ``CELL_ROWS`` of ``rows`` rows."""
    cells = max(64, -(-rows // CELL_ROWS))
    return F.floor((key / F.lit(2.0 ** 64) + 0.5) * cells)
