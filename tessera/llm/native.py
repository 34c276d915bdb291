"""Small helpers for expressions built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

#: What separates words: the space and the control characters 9 to 13.
SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also when ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    """The words of a text in order; none for a null, empty or blank text."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)),
               lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, "[ \\x09-\\x0D]+")))


def total(values: Column) -> Column:
    """Sum of an array of numbers as a long; 0 when it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b.cast("long"))
