"""Return and risk figures of accounts, from their value on each date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lag,
    lit,
    log,
    max_by,
    min_by,
    stddev_pop,
    try_divide,
    when,
    year,
)

from barweave.functions.numeric import percent_change, relative_change
from barweave.functions.windows import expanding_window

TRADING_DAYS_PER_YEAR = 252
RISK_FREE_RATE = 0.01

# Yearly returns that deviate less than this have no meaningful Sharpe ratio.
MIN_STDDEV = 1e-12


def compute_performance(
    equity: DataFrame,
    account: Sequence[str],
    starting_cash: float,
    risk_free: float = RISK_FREE_RATE,
) -> DataFrame:
    """One row per account of ``equity``, which has its ``value`` and its ticker's ``close`` by date.

    Returns: ``days``, ``final_value``, ``log_return`` and ``annual_return`` (null unless the final value
    is positive) and, in percent, ``total_return``, ``buy_hold_return`` and ``excess_return``.

    Risk: ``years``, ``mean_return`` and ``sharpe`` from calendar-year returns, partial years included;
    ``is_solvent``, whether every year started from a positive value; and the falls from the running
    peak as ``max_drawdown`` and ``last_drawdown`` in percent and ``max_loss`` in money.

    Only the figures that the caller selects are computed.
    """
    cash = lit(starting_cash)
    peak = greatest(F.max("value").over(expanding_window(account)), cash)
    loss = col("peak") - col("value")
    drawdown = try_divide(100 * loss, "peak")
    years = (
        equity.withColumn("peak", peak)
        .groupBy(*account, year("date").alias("year"))
        .agg(
            count("*").alias("days"),
            min_by("close", "date").alias("first_close"),
            max_by("close", "date").alias("last_close"),
            max_by("value", "date").alias("last_value"),
            max_by(drawdown, "date").alias("last_drawdown"),
            F.max(drawdown).alias("max_drawdown"),
            F.max(loss).alias("max_loss"),
        )
    )

    opening = coalesce(
        lag("last_value").over(Window.partitionBy(*account).orderBy("year")), cash
    )
    yearly = relative_change("last_value", "opening_value")
    deviation = stddev_pop(yearly)
    final_value = max_by("last_value", "year")
    total_return = percent_change(final_value, cash)
    log_return = log(try_divide(final_value, cash))
    buy_hold_return = percent_change(
        max_by("last_close", "year"), min_by("first_close", "year")
    )
    return (
        years.withColumn("opening_value", opening)
        .groupBy(*account)
        .agg(
            F.sum("days").alias("days"),
            final_value.alias("final_value"),
            total_return.alias("total_return"),
            log_return.alias("log_return"),
            expm1(TRADING_DAYS_PER_YEAR * log_return / F.sum("days")).alias(
                "annual_return"
            ),
            buy_hold_return.alias("buy_hold_return"),
            (total_return - buy_hold_return).alias("excess_return"),
            count("*").cast("int").alias("years"),
            avg(yearly).alias("mean_return"),
            when(
                deviation >= MIN_STDDEV, try_divide(avg(yearly) - risk_free, deviation)
            ).alias("sharpe"),
            (F.min("opening_value") > 0).alias("is_solvent"),
            F.max("max_drawdown").alias("max_drawdown"),
            F.max("max_loss").alias("max_loss"),
            max_by("last_drawdown", "year").alias("last_drawdown"),
        )
    )


def buy_and_hold(feed: DataFrame) -> DataFrame:
    """Each ticker's percent return from its first close to its last, fully invested and free of fees."""
    spans = feed.groupBy("ticker").agg(
        count("*").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        min_by("close", "date").alias("first_close"),
        max_by("close", "date").alias("last_close"),
    )
    return spans.withColumn(
        "buy_hold_return", percent_change("last_close", "first_close")
    )
