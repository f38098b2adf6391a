"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def once(value: Column) -> Column:
    """Block predicate pushdown through `value`. Use as a top-level select or withColumn expression.

    Spark pushes a filter below a projection by inlining the column's expression, so a parsed
    value that is filtered three times is parsed four times. Filters on a generator's output are
    not pushed down, and this generator yields exactly one row with the value unchanged.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it repeatedly."""
    return transform(array(value), body)[0]
