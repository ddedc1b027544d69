"""Key formatting shared by the loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_title_id(col: Column | str) -> Column:
    """Catalog title id of a numeric id: ``tt`` plus at least seven digits.

    ``42`` gives ``tt0000042``; ids of eight or more digits appear whole
    (``lpad`` would truncate them); NULL stays NULL rather than ``ttnull``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string("tt%07d", c))


def rtrim_spaces(col: Column | str) -> Column:
    """Drop the space padding of a fixed-width key column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, " +$", "")
