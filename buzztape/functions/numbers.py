"""Strict parsing of numeric strings, and ratios with exact rounding to two decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nullifzero, when


def parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type`. Return null unless it fully matches `pattern` and is in range."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_count(column: str) -> Column:
    """Parse a count or rank of one to nine digits. Return null for '12.0', '1,204', '-1' or ''."""
    return parse_number(col(column), "[0-9]{1,9}", "int")


def to_wide_decimal(integer: Column) -> Column:
    """Cast an integer to decimal(38,0) so that products of sums stay exact."""
    return integer.cast("decimal(38,0)")


def rounded_thousandths(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, round to two decimal places and return integer thousandths.

    Ties round away from zero. Integer division detects them exactly, whereas a double cannot
    distinguish 0.285 from 0.28499999. Returns null if the denominator is zero.
    """
    thousandths = call_function(
        "div",
        to_wide_decimal(numerator) * 1000,
        nullifzero(to_wide_decimal(denominator)),
    )
    return F.round(thousandths, -1)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two integers to two decimals, or null if the denominator is zero."""
    return rounded_thousandths(numerator, denominator) / 1000


def rounded_relative_change(current: Column, previous: Column) -> Column:
    """Return an integer's relative change to two decimals, or null if `previous` is 0 or null."""
    return rounded_ratio(to_wide_decimal(current) - to_wide_decimal(previous), previous)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def single_value_or_null(value: Column) -> Column:
    """Return a group's only distinct non-null value, or null if it has none or several."""
    return when(F.min(value) == F.max(value), F.min(value))
