"""Aggregates for summary statistics and evaluation metrics. Paired inputs must both be non-null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from barweave.functions.numeric import ColumnOrName, as_column


def is_non_constant(value: ColumnOrName) -> Column:
    """Return whether the group has at least two distinct values.

    Compares min and max because merging partial variances leaves floating-point error on constant input.
    """
    return F.min(value) < F.max(value)


def standardization_scale(value: ColumnOrName) -> Column:
    """Return the standardization divisor: the population standard deviation, or 1 for constant input."""
    return when(is_non_constant(value), stddev_pop(value)).otherwise(1.0)


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows that satisfy the condition."""
    return avg(condition.cast("int"))


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Pearson correlation, or null if there are fewer than two rows or either column is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode, even inside a conditional guard.
    """
    coefficient = try_divide(
        covar_pop(left, right), stddev_pop(left) * stddev_pop(right)
    )
    return when(is_non_constant(left) & is_non_constant(right), coefficient)


def directional_accuracy(prediction: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the fraction of rows whose direction is predicted correctly. Zero counts as a down move."""
    return fraction_where((as_column(prediction) > 0) == (as_column(label) > 0))


def mean_squared_error(prediction: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the mean squared error between predictions and labels."""
    error = as_column(prediction) - as_column(label)
    return avg(error * error)


def r_squared(prediction: ColumnOrName, label: ColumnOrName) -> Column:
    """Return R-squared as ``1 - MSE / var(label)``, which unlike ``regr_r2`` can be negative.

    The result is null for a single row. A constant label scores 1 if predicted exactly, otherwise 0.
    """
    mse = mean_squared_error(prediction, label)
    r2 = 1 - try_divide(mse, var_pop(label))
    return when(is_non_constant(label), r2).when(
        count(label) > 1, (mse == 0).cast("double")
    )
