"""Column expressions for whole texts, all inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white space characters: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole(text: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row.

    A lambda of a higher-order function computes its free expressions anew for every
    element; passing the value in as a lambda variable avoids that.
    """
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; all-ASCII texts take Spark's faster ``lower``."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _UPPER.lower())))


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    return F.filter(F.split(text, SPACE_CLASS + "+"), lambda w: w != "")
