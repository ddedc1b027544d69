"""A bit table of fixed size that tells tasks which hashes can be skipped."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class HashFilter:
    """Membership of 64-bit hashes in a set of any size, with false positives but no misses.

    The table's size does not depend on the data, so it can be broadcast.  A set
    that fills the table makes it useless but not wrong.
    """

    def __init__(self, rows: DataFrame, hashes: Column, bits: int = 1 << 23) -> None:
        maps = rows.select((F.pmod(hashes, F.lit(bits)) + 1).alias("p")).groupBy(F.bitmap_bucket_number("p").alias("b")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect()
        table = np.zeros((bits + 7) // 8, np.uint8)
        for row in maps:
            start = (row.b - 1) * len(row.bits)
            table[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)[:len(table) - start]
        self.bits, self.table = bits, table

    def __contains__(self, value: int) -> bool:
        return bool(self.keeps(np.array([value]))[0])

    def keeps(self, hashes: np.ndarray) -> np.ndarray:
        """For signed 64-bit hashes, whether each may be in the set."""
        place = hashes % self.bits
        return (self.table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
