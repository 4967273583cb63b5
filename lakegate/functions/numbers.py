"""Strict number parsing and exact percentages. Invalid input returns null, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, try_divide, when

from lakegate.functions.text import matches

_INTEGER_PATTERN = r" *+[+-]?[0-9]++ *+"
_DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def as_number(text: Column) -> Column:
    """Parse decimal text as a finite double. A plain cast would also accept ``NaN``, ``1d`` and ``0x1p3``."""
    return finite_or_null(
        when(matches(text, _DECIMAL_PATTERN), text.try_cast("double"))
    )


def as_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return when(matches(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or 0 if ``total`` is 0."""
    return coalesce(try_divide(part * 100.0, total), lit(0.0))


def rounded_percent(part: Column, total: Column, scale: int) -> Column:
    """Compute a percentage from two counts, rounded half to even. Decimal arithmetic keeps ties exact."""
    return bround(
        try_divide(part.cast("decimal(19,0)") * 100, total.cast("decimal(19,0)")), scale
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))
