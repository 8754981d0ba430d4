"""Trading calendar operations. The calendar contains every date on which any ticker has a row.

It grows by about 252 dates a year regardless of the number of tickers, so it is safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from barweave.defaults import BAR_KEY
from barweave.functions.windows import lag_value, lead_value, full_series_window
from barweave.operators.indicators import with_returns


def _sorted_dates(df: DataFrame) -> DataFrame:
    return (
        df.select("date")
        .distinct()
        .agg(sort_array(collect_list("date")).alias("dates"))
    )


def trading_days(df: DataFrame) -> Column:
    """Return the ascending array of distinct dates as a scalar subquery, usable in any projection."""
    return _sorted_dates(df).scalar()


def with_day_index(df: DataFrame, calendar_of: DataFrame) -> DataFrame:
    """Add ``day_index``, the zero-based position of each date among the dates in ``calendar_of``."""
    calendar = _sorted_dates(calendar_of).select(
        posexplode("dates").alias("day_index", "date")
    )
    return df.join(broadcast(calendar), "date")


def align_calendar(bars: DataFrame, calendar_of: DataFrame | None = None) -> DataFrame:
    """Return one row per ticker and trading day, with ``day_index``, ``has_bar`` and nulls on missing days.

    The calendar is derived from ``calendar_of``, which defaults to ``bars``. Each bar is exploded over the gap
    before it, and a ticker's last bar also over the days after it, so the full grid is never shuffled.
    """
    calendar_of = bars if calendar_of is None else calendar_of
    indexed = with_day_index(bars, calendar_of).withColumnRenamed(
        "day_index", "bar_day"
    )
    day = col("day_index")
    bar_day = col("bar_day")
    spans = indexed.withColumns(
        {
            "since": coalesce(lag_value(bar_day) + 1, lit(0)),
            "is_last": lead_value(bar_day).isNull(),
        }
    )
    days = trading_days(calendar_of)
    grid = spans.withColumn(
        "until", when(col("is_last"), size(days) - 1).otherwise(bar_day)
    ).withColumn("day_index", explode(sequence("since", "until")))
    values = [
        when(day == bar_day, col(name)).alias(name)
        for name in bars.columns
        if name not in BAR_KEY
    ]
    return grid.select(
        "ticker",
        days[day].alias("date"),
        day.cast("long"),
        (day == bar_day).alias("has_bar"),
        *values
    )


def forward_fill_closes(
    bars: DataFrame, calendar_of: DataFrame | None = None
) -> DataFrame:
    """Forward-fill each ticker's close over every trading day from its first close to its last bar.

    ``stale_days`` counts trading days since the last observed close. Each close is exploded over the
    days until the next one, so no rows are generated outside a ticker's date range.
    """
    calendar_of = bars if calendar_of is None else calendar_of
    day = col("day_index")
    indexed = with_day_index(bars.select(*BAR_KEY, "close"), calendar_of)
    closes = indexed.withColumn(
        "last_day", F.max(day).over(full_series_window())
    ).dropna(subset="close")
    spans = closes.withColumn("held_until", coalesce(lead_value(day) - 1, "last_day"))
    filled = spans.select(
        "ticker",
        "close",
        posexplode(sequence(day, "held_until")).alias("stale_days", "day_index"),
    )
    return filled.select(
        "ticker",
        trading_days(calendar_of)[day].alias("date"),
        "close",
        col("stale_days").cast("long"),
    )


def compute_gap_filled_returns(
    bars: DataFrame,
    periods: Sequence[int] = (1, 21),
    calendar_of: DataFrame | None = None,
) -> DataFrame:
    """Compute returns from forward-filled closes, with ``periods`` measured in trading days rather than bars."""
    return with_returns(forward_fill_closes(bars, calendar_of), periods)
