"""Column expressions that clean the text fields of the feeds.

All are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (tabs, no-break spaces,
# ideographic spaces), which Spark's trim() would leave in place.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A decimal written as an optional minus, ASCII digits, and optionally a point
# followed by ASCII digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

# Feed genres spelt differently from the catalog's genre names.
GENRE_SYNONYMS = {
    "Thriller/Suspense": "Thriller",
    "Black Comedy": "Comedy",
    "Romantic Comedy": "Romance",
}


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True when the text is NULL or empty after stripping white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_space(c) == "")


def normalize_title(col: Column | str) -> Column:
    """Match key of a feed title: stripped, then upper-cased in full Unicode."""
    return F.upper(strip_space(col))


def title_key(col: Column | str) -> Column:
    """Match key of a catalog title: upper-cased only, never trimmed."""
    return F.upper(F.col(col) if isinstance(col, str) else col)


def canonical_genre(col: Column | str, synonyms: dict[str, str] = GENRE_SYNONYMS) -> Column:
    """Strip a feed genre and map feed spellings to catalog genre names.

    The comparison is case-sensitive: ``romantic comedy`` passes unchanged.
    """
    g = strip_space(col)
    mapping = F.create_map(*[F.lit(x) for kv in synonyms.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, g), g)


def year_from_slash_date(col: Column | str) -> Column:
    """Year of an ``M/D/YYYY`` date: its third ``/`` piece as an integer.

    NULL when there is no third piece or it is not an integer, so ``2011`` and
    ``2011-06-01`` give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.get(F.split(c, "/"), 2).try_cast("int")


def year_from_prefix(col: Column | str) -> Column:
    """First four characters as a year, when they are four ASCII digits."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def clean_money(col: Column | str) -> Column:
    """Whole-number amount from money text: keep only the ASCII digits.

    ``$1,500,000.00`` gives 150000000 and ``-$5`` gives 5; text without a
    digit (``n/a``, empty, NULL) gives -1, the feed's missing marker.  Amounts
    are longs, so values beyond 32 bits are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.coalesce(digits, F.lit("")) == "", F.lit(-1).cast("long")).otherwise(
        digits.try_cast("long")
    )


def split_list(col: Column | str, sep: str = ",") -> Column:
    """The pieces of a separated list, as an array (NULL for NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, sep)


def list_contains(col: Column | str, value: Column | str, sep: str = ",") -> Column:
    """True when a separated list holds ``value`` exactly (case-sensitive)."""
    v = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.array_contains(split_list(col, sep), v), F.lit(False))


def blank_to_sentinel(col: Column | str, dtype: str, value: int = -1) -> Column:
    """Typed value of a text field, or ``value`` when the field is blank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_blank(c), F.lit(value).cast(dtype)).otherwise(strip_space(c).try_cast(dtype))


def sentinel_to_null(col: Column | str, value: int = -1) -> Column:
    """NULL where the column holds the missing-value marker ``value``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(value))


def drop_blank_keys(df, col: str):
    """Rows whose external id ``col`` is neither NULL nor blank."""
    return df.where(~is_blank(col))
