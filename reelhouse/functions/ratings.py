"""Validation and rounding of feed ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import strip_space

# Exact type the rating text is parsed to, enough for sums of a hundred
# billion ratings of one film.  Longer fractions are rounded to 18 places.
RATING_DECIMAL = "decimal(37,18)"


# A rating text that is, after white space, a plain decimal: optional minus,
# ASCII digits, optionally a point and more ASCII digits.  Group 1 is the number.
RATING_TEXT = r"(?U)^\s*(-?[0-9]+(?:\.[0-9]+)?)\s*$"
# Such a text with a value from 0.5 to 5, however many places it has.
RATING_IN_RANGE = r"(?U)^\s*0*(?:0?\.[5-9][0-9]*|[1-4](?:\.[0-9]+)?|5(?:\.0+)?)\s*$"


def rating_value(col: Column | str) -> Column:
    """The exact value of a rating written as a plain decimal, else NULL.

    One anchored regular expression both checks the form and extracts the
    number; a text that fails it extracts as blank, which ``try_cast`` turns
    into NULL, so the expression holds the regular expression only once.
    Catalyst inlines this expression wherever the value is used (the range
    filter and the projection), so each copy costs one scan of the text.
    """
    number = F.regexp_extract(F.col(col) if isinstance(col, str) else col, RATING_TEXT, 1)
    return number.try_cast(RATING_DECIMAL)


def is_valid_rating(col: Column | str) -> Column:
    """True for a plain decimal from 0.5 to 5.0, tested on the text itself, so no place is rounded away."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(RATING_TEXT) & c.rlike(RATING_IN_RANGE), F.lit(False))


def rating_reason(col: Column | str) -> Column:
    """Why a rating cannot be loaded, or NULL when it is valid.

    ``missing`` for NULL or blank text; ``out_of_range`` for a plain decimal
    outside 0.5 to 5.0; ``not_a_number`` for anything else (``4,5``, ``five``,
    ``NaN``, digits other than ASCII).
    """
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull() | (strip_space(c) == ""), F.lit("missing"))
        .when(~c.rlike(RATING_TEXT), F.lit("not_a_number"))
        .when(~is_valid_rating(c), F.lit("out_of_range"))
    )


def mean_two_places(total: Column, count: Column) -> Column:
    """``total / count`` rounded half up to two places, as decimal(3,2).

    The decimal quotient carries 18 places before the rounding, so the result
    is the exactly rounded mean for any realistic count.
    """
    return F.round(total / count.cast("decimal(20,0)"), 2).cast("decimal(3,2)")


def store_one_place(mean2: Column) -> Column:
    """Round a two-place mean half up to the stored single place (3.45 -> 3.5)."""
    return F.round(mean2, 1).cast("decimal(3,1)")
