"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole_text(text: Column) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case in every language."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for NULL or blank text."""
    return F.array_remove(F.split(whole_text(text), WHITE_SPACE_RUN), "")


def seeded_key(seed: int, *cols: Column) -> Column:
    """A uniform 63-bit number per row content, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 1)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas use it.

    A column named inside a higher-order function is computed again for every element
    when Spark merges projections; a bound variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
