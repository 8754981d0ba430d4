"""Backtest a single market-wide portfolio that holds the tickers with the highest forecasts."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count_if,
    lead,
    lit,
    max_by,
    product,
    struct,
    when,
)

from barweave.defaults import HORIZON
from barweave.functions.trading import TradingConfig
from barweave.operators.ordering import OrderedGroups
from barweave.sources.tables import Table
from barweave.storage import materialize

_DAYS = Table("days", {"date": "date", "period": "int", "is_signal": "boolean"})
_PERIODS = Table("periods", {"period": "int", "start_date": "date", "end_date": "date"})


@dataclass(frozen=True)
class Schedule:
    """Portfolio rebalancing schedule. The size of both tables is bounded by the number of trading dates.

    Forecasts are sampled at a fixed interval and traded on the next date, which ends one holding period and starts
    the next. ``days`` maps each date to the first period that starts on or after it.
    """

    days: DataFrame
    periods: DataFrame

    @classmethod
    def of(cls, feed: DataFrame, holding_days: int = HORIZON) -> "Schedule":
        """Build a schedule from the feed's distinct dates."""
        if holding_days < 2:
            raise ValueError("A period lasts at least two dates")
        dates = sorted(row.date for row in feed.select("date").distinct().collect())
        days = [
            {
                "date": day,
                "period": math.ceil((index - 1) / holding_days),
                "is_signal": index % holding_days == 0,
            }
            for index, day in enumerate(dates)
        ]
        periods = [
            {
                "period": period,
                "start_date": dates[start],
                "end_date": dates[min(start + holding_days, len(dates) - 1)],
            }
            for period, start in enumerate(range(1, len(dates) - 1, holding_days))
        ]
        return cls(
            _DAYS.create(feed.sparkSession, days),
            _PERIODS.create(feed.sparkSession, periods),
        )


def rank_candidates(
    feed: DataFrame, schedule: Schedule, top_fraction: float = 0.3
) -> DataFrame:
    """Compute the portfolio ``weight`` and price ``growth`` for each period and ticker with a forecast.

    The ``top_fraction`` of tickers by forecast (rounded up, ties broken by ticker) are equally weighted, and the
    rest get weight 0. Each ticker is priced at its latest close, however stale. The feed is first aggregated to
    one row per ticker and period.
    """
    prices = (
        feed.join(broadcast(schedule.days), "date")
        .groupBy("ticker", "period")
        .agg(
            max_by("close", "date").alias("price"),
            F.max(when(col("is_signal"), col("prediction"))).alias("prediction"),
        )
    )
    next_row = lead(struct("period", "price")).over(
        Window.partitionBy("ticker").orderBy("period")
    )
    growth = when(
        next_row["period"] == col("period") + 1, next_row["price"] / col("price")
    ).otherwise(1.0)
    candidates = prices.withColumns(
        {"growth": growth, "order": -col("prediction")}
    ).dropna(subset="prediction")
    candidates = materialize(
        candidates.join(broadcast(schedule.periods), "period", "semi")
    )

    ranked = (
        OrderedGroups.of(candidates, ["period"], ["order", "ticker"])
        .running_sum("place", lit(1), "peers")
        .rows
    )
    fraction = Fraction(str(top_fraction))
    num_holdings = ceil(col("peers") * fraction.numerator / fraction.denominator)
    weight = when(col("place") <= num_holdings, 1 / num_holdings).otherwise(0.0)
    return ranked.select(
        "period", "ticker", "prediction", weight.alias("weight"), "growth"
    )


def portfolio_report(
    candidates: DataFrame, schedule: Schedule, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Report each period's gross return, benchmark return, turnover and portfolio value net of commission.

    The gross return is the mean over holdings, and the benchmark return is the mean over all candidates.
    Turnover is the sum of absolute differences between each ticker's target weight and its drifted prior weight.
    """
    weight, growth = col("weight"), col("growth")
    returns = candidates.groupBy("period").agg(
        count_if(weight > 0).alias("holdings"),
        avg(when(weight > 0, growth)).alias("held_growth"),
        avg(growth - 1).alias("benchmark_return"),
    )
    holdings = candidates.where(weight > 0).join(broadcast(returns), "period")
    drifted_weights = holdings.select(
        col("period") + 1, "ticker", -weight * growth / col("held_growth")
    )
    weight_changes = holdings.select("period", "ticker", "weight").union(
        drifted_weights
    )
    trades = weight_changes.groupBy("period", "ticker").agg(
        F.abs(F.sum("weight")).alias("traded")
    )
    turnover = trades.groupBy("period").agg(F.sum("traded").alias("turnover"))

    metrics = returns.withColumn("gross_return", col("held_growth") - 1)
    report = (
        schedule.periods.join(metrics, "period", "left")
        .join(turnover, "period", "left")
        .fillna(0)
    )
    net_growth = (1 - config.commission * col("turnover")) * (1 + col("gross_return"))
    value = config.cash * product(net_growth).over(Window.orderBy("period"))
    columns = "holdings", "gross_return", "benchmark_return", "turnover"
    return report.select(*schedule.periods.columns, *columns, value.alias("value"))
