"""Comparing the members of candidate buckets inside tasks of bounded size.

A bucket of any size is cut into blocks by the hash of its members' ids, and
every two blocks (and every block with itself) become one cell.  Any two
members of a bucket meet in exactly one cell that is responsible for them,
no cell holds more than about twice the block size, and the pairs are looked
at inside the task: only what the comparison returns leaves it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_cells(size: Column, member: Column, block: int) -> Column:
    """The cells of one member of a bucket with ``size`` members: array of (first, second, own)."""
    n = F.ceil(size / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64(member, F.lit("block")), n).cast("int")
    return F.transform(F.sequence(F.lit(0), n - 1), lambda other: F.struct(
        F.least(own, other).alias("first"), F.greatest(own, other).alias("second"), own.alias("own")))


def group_slices(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` in a partition sorted by it, each as one table."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if kept and kept[0].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(kept)
            kept = []
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            kept.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(kept)
                kept = []
    if kept:
        yield pa.Table.from_batches(kept)


def by_cell(rows: DataFrame, cell: str, compare: Callable[[pa.Table], dict | None], schema: str) -> DataFrame:
    """Run ``compare`` on the rows of each cell; it returns columns by name, or None for no rows."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for table in group_slices(batches, cell):
            if table.num_rows > 1 and (out := compare(table)) is not None:
                found.append(pa.table(out, schema=arrow))
                n += found[-1].num_rows
            if n >= 10_000:
                yield from pa.concat_tables(found).combine_chunks().to_batches()
                found, n = [], 0
        if found:
            yield from pa.concat_tables(found).combine_chunks().to_batches()

    return rows.repartition(cell).sortWithinPartitions(cell).mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int, size: int = 1 << 24) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows or ``size`` bytes, cut only where ``key`` changes, from a partition sorted by it."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            kept.append(batch.slice(start, 1024))
            if sum(b.num_rows for b in kept) < rows and sum(b.nbytes for b in kept) < size:
                continue
            last = kept[-1].column(key)[-1].as_py()
            table = pa.Table.from_batches(kept)
            end = int(np.searchsorted(table[key].to_numpy() == last, True))
            if end:
                yield table.slice(0, end)
            kept = table.slice(end).combine_chunks().to_batches()
    if kept:
        yield pa.Table.from_batches(kept)


def by_groups(rows: DataFrame, key: str, compare: Callable[[pa.Table], dict], schema: str, at_once: int = 8192) -> DataFrame:
    """Run ``compare`` on many whole groups of equal ``key`` at once; it returns columns by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key, at_once):
            yield from pa.table(compare(table), schema=arrow).to_batches()

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def pairs_in_groups(place: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of one group, in parts; ``place`` counts each group's rows from 0.

    Neighbours come first, then rows that are ever further apart.
    """
    apart, a, b, n = 1, [], [], 0
    rows, due = np.flatnonzero(place >= 1), 1
    while len(rows):
        a.append(rows)
        b.append(rows - apart)
        n += len(rows)
        if apart == due or n >= most:
            yield np.concatenate(a), np.concatenate(b)
            a, b, n, due = [], [], 0, max(due, 2 * apart)
        apart += 1
        rows = rows[place[rows] >= apart]
    if a:
        yield np.concatenate(a), np.concatenate(b)


def least_linked(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the lowest position that each position reaches."""
    n = len(linked)
    linked = linked | np.eye(n, dtype=bool)
    low = np.arange(n)
    while True:
        new = np.where(linked, low[None, :], n).min(axis=1)
        new = new[new]
        if (new == low).all():
            return low
        low = new
