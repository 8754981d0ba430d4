"""Scalar helpers for doubles that may be null, NaN or infinite.

Spark sorts NaN above every number, so ``NaN > 0`` is true. Missing values are therefore normalized to
null at ingestion, so downstream code only needs to handle nulls.
"""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Infinite values are preserved."""
    return nanvl(value, lit(None))


def finite(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(F.abs(value) < math.inf, as_column(value))


def is_valid_price(value: ColumnOrName) -> Column:
    """Return whether the value is positive and finite, or null for null input."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def valid_price(value: ColumnOrName) -> Column:
    """Return the value if it is positive and finite, otherwise null."""
    return when(is_valid_price(value), as_column(value))


def valid_volume(value: ColumnOrName) -> Column:
    """Return the value if it is finite and non-negative, otherwise null."""
    value = as_column(value)
    return when((value >= 0) & (value < math.inf), value)


def null_to_false(condition: Column) -> Column:
    """Replace null with false in a boolean column."""
    return coalesce(condition, lit(False))


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``new / old - 1``, or null if ``old`` is zero."""
    return try_divide(new, old) - 1


def percent_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return :func:`relative_change` as a percentage."""
    return relative_change(new, old) * 100


def clip(value: ColumnOrName, lower: Column, upper: Column) -> Column:
    """Clip the value to the bounds. Null values stay null and null bounds are ignored."""
    return when(isnotnull(value), least(greatest(value, lower), upper))


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right."""
    return reduce(add, terms)


def count_non_null(values: Iterable[ColumnOrName]) -> Column:
    """Count the non-null values in each row."""
    return total(isnotnull(value).cast("int") for value in values)


def mean_non_null(values: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise mean of the non-null values, or null if there are none."""
    values = list(values)
    return try_divide(
        total(coalesce(value, lit(0.0)) for value in values), count_non_null(values)
    )
