"""Window functions for daily time series. Rolling frames count rows, not days, and end at the current row.

A series has at most one row per date, so its window partition size is bounded by the calendar (about 252
rows a year) regardless of the number of tickers or deliveries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    row_number,
    size,
    sqrt,
    struct,
    when,
)

from barweave.defaults import TICKER_KEY
from barweave.functions.numeric import ColumnOrName, nan_to_null


def date_ordered_window(by: Sequence[str] = TICKER_KEY) -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*by).orderBy("date")


def expanding_window(by: Sequence[str] = TICKER_KEY) -> WindowSpec:
    """Return a window from the start of the series through the current row."""
    return date_ordered_window(by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window(by: Sequence[str] = TICKER_KEY) -> WindowSpec:
    """Return a window over the entire series, ordered by date so it runs in the same pass as the other windows."""
    return date_ordered_window(by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def lag_value(
    value: ColumnOrName, offset: int = 1, by: Sequence[str] = TICKER_KEY
) -> Column:
    """Return the value ``offset`` rows before the current row."""
    return lag(value, offset).over(date_ordered_window(by))


def lead_value(
    value: ColumnOrName, offset: int = 1, by: Sequence[str] = TICKER_KEY
) -> Column:
    """Return the value ``offset`` rows after the current row."""
    return lead(value, offset).over(date_ordered_window(by))


def row_index(by: Sequence[str] = TICKER_KEY) -> Column:
    """Return the zero-based index of each row within its series."""
    return (row_number().over(date_ordered_window(by)) - 1).cast("long")


def rolling_mean(
    value: ColumnOrName, window_size: int, by: Sequence[str] = TICKER_KEY
) -> Column:
    """Return the mean of the last ``window_size`` values, or null if any are missing.

    Nulls are replaced with NaN, which propagates through the sum and avoids a non-null count for every frame.
    """
    rolling_sum = F.sum(coalesce(value, lit(math.nan))).over(
        _rolling_window(window_size, by)
    )
    return when(
        row_index(by) >= window_size - 1, nan_to_null(rolling_sum) / window_size
    )


def with_rolling_moments(
    df: DataFrame,
    column: str,
    window_size: int,
    output_column: str,
    by: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add a struct column of rolling statistics; null unless the frame has ``window_size`` non-null values.

    The fields are ``mean``, sample standard ``deviation`` and central moments ``m2`` to ``m4``. Constant input
    gives exact zeros for the deviation and moments. Spark's built-in moment aggregates are recomputed for every
    frame and are an order of magnitude slower than these sums, which are unrolled to compile to plain arithmetic.
    """
    value_columns = [f"_value_{i}" for i in range(window_size)]

    def build_moment_expr(power: int, center: str) -> str:
        terms = [" * ".join([f"({name} - {center})"] * power) for name in value_columns]
        return f"({' + '.join(terms)}) / {window_size}"

    stddev = sqrt(col("_m2") * window_size / (window_size - 1)).alias("deviation")
    stats = struct(
        stddev, *[col(f"_{field}").alias(field) for field in ("mean", "m2", "m3", "m4")]
    )
    return (
        df.withColumn(
            "_recent", collect_list(column).over(_rolling_window(window_size, by))
        )
        .selectExpr(
            "*",
            *[
                f"coalesce(get(_recent, {i}), 0) AS {name}"
                for i, name in enumerate(value_columns)
            ],
        )
        .selectExpr(
            "*",
            f"{value_columns[0]} + {build_moment_expr(1, center=value_columns[0])} AS _mean",
        )
        .selectExpr(
            "*",
            *[
                f"{build_moment_expr(power, center='_mean')} AS _m{power}"
                for power in (2, 3, 4)
            ],
        )
        .withColumn(output_column, when(size("_recent") == window_size, stats))
        .select(*df.columns, output_column)
    )


def _rolling_window(window_size: int, by: Sequence[str]) -> WindowSpec:
    return date_ordered_window(by).rowsBetween(1 - window_size, Window.currentRow)
